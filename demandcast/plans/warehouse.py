"""A warehouse of named, validated tables under one root directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.operators.features import (
    HISTORY_INPUTS,
    build_model_input,
    build_warehouse_features,
)
from demandcast.operators.integrity import make_table_validator
from demandcast.period import Period, get_session_period
from demandcast.schemas import WAREHOUSE_TABLE_SCHEMAS
from demandcast.session import run_concurrently, resolve_work_dir
from demandcast.sources.catalog import Catalog
from demandcast.sources.files import HadoopPath
from demandcast.sources.tables import (
    TableLayout,
    StagedWrite,
    Table,
    monthly_layout,
    wide_monthly_layout,
)

MODEL_INPUT_VIEW = "v_daily_model_input"

# Partition tables that grow with the household count and are partially read or updated; others are written in full.
_LAYOUTS = {
    "energy": monthly_layout(),
    "merged_corrections": monthly_layout(),
    "household_features": wide_monthly_layout(
        plain=("consumption", "y_next", *HISTORY_INPUTS)
    ),
    "next_day_forecasts": monthly_layout("forecast_date"),
    "training_rows": TableLayout("role", regroup=False),
}
# Derived tables become stale when these upstream tables change.
_UPSTREAM_TABLES = {
    "avg_consumption": ("energy",),
    "household_features": ("energy", "weather"),
}
_LINEAGE_KEY = "derived_from"


class Warehouse:
    """Manage tables in `folder`, or in a new subdirectory of the session's shared directory.

    `period` is the allowed date range. It defaults to the range of the stored calendar, or to the
    session's period if there is no calendar yet. If `database` is set, published tables and the
    model input view are also registered in the SQL catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        period: Period | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_work_dir(spark, folder)
        self._held_back: dict[str, tuple[StagedWrite, Warehouse | None]] | None = None
        self.period = period or self.calendar_period() or get_session_period(spark)
        self._catalog = Catalog(spark, database, self.folder) if database else None

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", _LAYOUTS.get(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def calendar_period(self) -> Period | None:
        """Return the date range of the stored calendar, or None if it has not been loaded."""
        return (
            Period.of(self.read("calendar"))
            if self.table("calendar").folders()
            else None
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        primary_key: Sequence[str] = (),
        upstream: Warehouse | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data.

        If `primary_key` is given, it must be unique and non-null, and all dates must be in the
        calendar. If validation or the write fails, the existing table is left unchanged. `upstream`
        is the warehouse, if any, whose current tables `df` was derived from.
        """
        table = self.table(name)
        staged = table.stage(
            df, make_table_validator(primary_key, self.period) if primary_key else None
        )
        if self._held_back is None:
            self._commit(name, staged, upstream)
        else:
            self._held_back[name] = staged, upstream
        return table.read_staged(staged)

    @contextmanager
    def publishing_together(self) -> Iterator[None]:
        """Defer commits until every table published in the block has been staged and validated."""
        self._held_back = {}
        try:
            yield
            for name, (staged, upstream) in self._held_back.items():
                self._commit(name, staged, upstream)
        finally:
            self._held_back = None

    def is_current(self, name: str) -> bool:
        """Return whether a table exists and was derived from the current version of each stored upstream table."""
        table = self.table(name)
        return table.exists() and table.notes().get(
            _LINEAGE_KEY
        ) == _build_lineage_metadata(name, self).get(_LINEAGE_KEY)

    def note_origin(self, name: str, upstream: Warehouse | None) -> None:
        """Record lineage for a table that was updated in place. See `publish` for `upstream`."""
        table = self.table(name)
        table.commit(
            StagedWrite(table.read().schema, {}),
            notes=_build_lineage_metadata(name, upstream),
        )
        self.declare(name)

    def publish_all(self, **tables: DataFrame) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Store the rows rejected by a table's latest load."""
        return self.publish(f"quarantine/{name}", rejected_df)

    def declare(self, name: str) -> None:
        """Register a table's current version in the SQL catalog, if one is configured."""
        if self._catalog and name.isidentifier():
            self._catalog.declare_table(name, self.table(name))

    def recreate(self) -> None:
        """Recreate the core tables as empty tables with their schemas, along with the model input view."""
        for name, schema_ddl in WAREHOUSE_TABLE_SCHEMAS.items():
            self.table(name).recreate(StructType.fromDDL(schema_ddl))
            self.declare(name)
        self.table("features_daily").recreate(
            build_warehouse_features(self.create_view()).schema
        )
        self.declare("features_daily")

    def create_view(self) -> DataFrame:
        """Register the daily model input as a SQL view and return it."""
        source_names = ("avg_consumption", "weather", "date_definitions")
        if self._catalog:
            consumption, weather, calendar = (
                f"{self._catalog.database}.{name}" for name in source_names
            )
            view_sql = f"SELECT * FROM {consumption} JOIN {weather} USING (date) JOIN {calendar} USING (date)"
            self._catalog.declare_view(MODEL_INPUT_VIEW, view_sql)
        return register_model_input_view(
            build_model_input(*map(self.read, source_names))
        )

    def _commit(
        self, name: str, staged: StagedWrite, upstream: Warehouse | None
    ) -> None:
        table = self.table(name)
        table.commit(
            staged,
            replacing=table.folders(),
            notes=_build_lineage_metadata(name, upstream),
        )
        self.declare(name)


def _build_lineage_metadata(name: str, upstream: Warehouse | None) -> dict:
    """Return the path and current version of each table in `upstream` that table `name` depends on."""
    sources = (
        [upstream.table(source) for source in _UPSTREAM_TABLES.get(name, ())]
        if upstream
        else []
    )
    versions = {
        HadoopPath(table.spark, table.path).qualified(): table.version()
        for table in sources
        if table.exists()
    }
    return {_LINEAGE_KEY: versions} if versions else {}


def register_model_input_view(df: DataFrame) -> DataFrame:
    """Register the daily model input as a temporary view and return a DataFrame that reads it."""
    df.createOrReplaceTempView(MODEL_INPUT_VIEW)
    return df.sparkSession.table(MODEL_INPUT_VIEW)
