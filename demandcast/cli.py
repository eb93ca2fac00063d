"""Command-line interface: `python -m demandcast --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandcast import queries
from demandcast.errors import IntegrityError, ModelError, ResumeError
from demandcast.operators.profiling import with_inferred_types
from demandcast.period import (
    FIRST_DAY_SETTING,
    LAST_DAY_SETTING,
    STUDY_PERIOD,
    get_session_period,
)
from demandcast.plans import csv_files, loading
from demandcast.plans.database_sync import sync_features
from demandcast.plans.end_to_end import ForecastPipeline
from demandcast.plans.study import MODEL_SETTING, WAREHOUSE_SETTING
from demandcast.plans.warehouse import MODEL_INPUT_VIEW, Warehouse
from demandcast.schemas import METER_CSV_SCHEMA
from demandcast.session import build_session
from demandcast.sources.csv import read_csv, stream_csv
from demandcast.sources.jdbc import Database
from demandcast.streaming.readings import CsvIngest

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in queries.available().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    if options.command == "query" and options.output_dir:
        if (
            "output_dir"
            not in inspect.signature(queries.available()[options.name]).parameters
        ):
            parser.error(
                f"{options.name} stores no tables; use --save to keep its result"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    for conf_key, day in (
        (FIRST_DAY_SETTING, options.first),
        (LAST_DAY_SETTING, options.last),
    ):
        if day:
            spark.conf.set(conf_key, day.isoformat())
    try:
        result = options.run(spark, options)
    except (IntegrityError, ModelError, ResumeError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.rows, truncate=40)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a built-in query on a directory of raw Parquet tables."""
    if options.from_warehouse:
        spark.conf.set(WAREHOUSE_SETTING, options.from_warehouse)
    if options.model:
        spark.conf.set(MODEL_SETTING, options.model)
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    return queries.available()[options.name](spark, options.data_dir, **query_kwargs)


def _run_forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Train, save and score a model from raw CSV files, resuming an interrupted run."""
    return ForecastPipeline(
        options.input_dir, options.output_dir, multiline=options.multiline
    ).run(spark)


def _profile(spark: SparkSession, options: Options) -> DataFrame:
    """Report the inferred type of each column in a CSV input."""
    return csv_files.infer_csv_schemas(
        spark, {options.source: options.source}, multiline=options.multiline
    )


def _read_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Read a CSV input with its inferred types."""
    return with_inferred_types(
        read_csv(spark, options.source, multiline=options.multiline)
    )


def _reformat_dates(spark: SparkSession, options: Options) -> None:
    """Copy a CSV, converting yyyyMMdd values to ISO dates."""
    paths = options.source, options.destination
    csv_files.reformat_csv_dates(
        spark, *paths, options.date_column, multiline=options.multiline
    )


def _trim_csv(spark: SparkSession, options: Options) -> None:
    """Filter a CSV to rows strictly between two dates, in place unless a destination is given."""
    names = ("after", "before", "destination", "date_format", "multiline")
    csv_files.filter_csv_by_date(
        spark,
        options.source,
        options.date_column,
        **{name: getattr(options, name) for name in names},
    )


def _preprocess_export(spark: SparkSession, options: Options) -> DataFrame:
    """Filter a ragged CSV export to the configured period and report the outcome of each line."""
    return csv_files.ingest_csv(
        spark,
        options.source,
        options.destination,
        options.date_column,
        get_session_period(spark),
    )


def _calendar(spark: SparkSession, options: Options) -> None:
    """Write the calendar and date_definitions CSV files to a load directory."""
    files = loading.WarehouseInputFiles.in_folder(options.load_dir)
    holidays = (
        read_csv(spark, options.holidays, "date date") if options.holidays else None
    )
    csv_files.write_calendar_csv(
        spark,
        get_session_period(spark),
        files.date_definitions,
        files.calendar,
        holidays,
    )


def _load_meters(spark: SparkSession, options: Options) -> DataFrame:
    """Overwrite a warehouse's readings from a trimmed meter CSV."""
    warehouse = Warehouse(spark, options.warehouse_dir)
    return loading.load_meter_csv(
        warehouse, options.source, strict=options.strict, multiline=options.multiline
    )


def _create_tables(spark: SparkSession, options: Options) -> None:
    """Recreate a warehouse with empty typed tables; old files are retained until they are expired."""
    Warehouse(spark, options.warehouse_dir, database=options.database).recreate()


def _build_warehouse(spark: SparkSession, options: Options) -> DataFrame:
    """Build all warehouse tables from a load directory's energy, weather, calendar and date_definitions."""
    warehouse = Warehouse(spark, options.warehouse_dir, database=options.database)
    files = loading.WarehouseInputFiles.in_folder(options.load_dir)
    return loading.build_warehouse(warehouse, files, multiline=options.multiline)


def _show_table(spark: SparkSession, options: Options) -> DataFrame:
    """Read the current version of a stored table."""
    return Warehouse(spark, options.warehouse_dir).read(options.table)


def _list_superseded_dirs(spark: SparkSession, options: Options) -> None:
    """List the directories no longer referenced by a table's current version."""
    for directory in (
        Warehouse(spark, options.warehouse_dir)
        .table(options.table)
        .superseded_folders()
    ):
        print(directory)


def _sync_features(spark: SparkSession, options: Options) -> DataFrame:
    """Compute features from a relational database's model input and overwrite its feature table."""
    database = Database(
        options.url, dict(setting.split("=", 1) for setting in options.property)
    )
    return sync_features(spark, database, options.source, options.target)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stream meter CSV files from a landing directory and append them to a typed log."""
    meter_stream = stream_csv(
        spark, options.landing_dir, METER_CSV_SCHEMA, multiline=options.multiline
    )
    CsvIngest(spark, options.output_dir).start(
        meter_stream, every=options.every
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandcast", description="Electricity demand analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument("name", choices=queries.available(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where the query keeps its tables, models and progress"
    )
    query.add_argument(
        "--from-warehouse", metavar="DIR", help="reuse the tables already loaded there"
    )
    query.add_argument(
        "--model",
        metavar="TABLE",
        help="score with the newest model in this table of that warehouse",
    )

    forecast = add_command("forecast", _run_forecast, "input_dir", "output_dir")
    profile = add_command("profile", _profile, "source")
    read = add_command("read-csv", _read_csv, "source")
    intake = add_command("intake", _preprocess_export, "source", "destination")
    reformat = add_command("reformat-dates", _reformat_dates, "source", "destination")
    calendar = add_command("calendar", _calendar, "load_dir")
    calendar.add_argument(
        "--holidays",
        metavar="CSV",
        help="a list of dates to flag in place of the rule days",
    )

    trim = add_command("trim", _trim_csv, "source")
    trim.add_argument("--after", type=date.fromisoformat)
    trim.add_argument("--before", type=date.fromisoformat)
    trim.add_argument("--destination")
    trim.add_argument(
        "--date-format", help="a pattern such as dd/MM/yyyy, if the dates are not ISO"
    )

    load = add_command("load-meters", _load_meters, "source", "warehouse_dir")
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on any row that would be quarantined",
    )

    build = add_command(
        "build-warehouse", _build_warehouse, "load_dir", "warehouse_dir"
    )
    for ddl_parser in (
        build,
        add_command("create-tables", _create_tables, "warehouse_dir"),
    ):
        ddl_parser.add_argument(
            "--database",
            help="also declare the tables and the view in this SQL database",
        )
    add_command("show-table", _show_table, "warehouse_dir", "table")
    add_command("superseded", _list_superseded_dirs, "warehouse_dir", "table")

    sync = add_command("sync-features", _sync_features, "url")
    sync.add_argument("--source", default=MODEL_INPUT_VIEW)
    sync.add_argument("--target", default="features_daily")
    sync.add_argument(
        "--property",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a JDBC property",
    )

    ingest = add_command("ingest", _ingest, "landing_dir", "output_dir")
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )

    parser.set_defaults(first=None, last=None)
    for period_parser in (query, forecast, intake, calendar, load, ingest):
        period_parser.add_argument(
            "--first",
            type=date.fromisoformat,
            help=f"first day kept, by default {STUDY_PERIOD.first}",
        )
        period_parser.add_argument(
            "--last",
            type=date.fromisoformat,
            help=f"last day kept, by default {STUDY_PERIOD.last}",
        )
    for rewrite_parser in (reformat, trim, intake):
        rewrite_parser.add_argument("--date-column", default="date")
    for csv_parser in (forecast, profile, read, reformat, trim, load, build, ingest):
        csv_parser.add_argument(
            "--multiline",
            action="store_true",
            help="fields hold line breaks; one task per file",
        )
    return parser
