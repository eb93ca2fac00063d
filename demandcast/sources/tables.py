"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job
leaves nothing to read. Here every write is staged and validated in a new directory, then
published through one small commit file that lists the table's current directories.
Committed files are never modified or deleted, so readers get snapshot isolation. Only one
job at a time may write to a table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from demandcast.session import (
    broadcast_if_small,
    materialize,
    create_small_dataframe,
    unsorted_writes,
)
from demandcast.sources.files import HadoopPath

Check = Callable[[DataFrame], None]

PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and the sort order within its files.

    With `regroup`, a shuffle rebalances each partition's rows into a few files. Without it, every task
    writes its own files for each partition, which suits wide rows that have already been shuffled.
    Without an `order`, rows are written unsorted to avoid sort spills.
    Dictionary encoding is disabled for the `plain` columns, which repeat too few values within a
    file to justify a dictionary for each open file.
    """

    partition_sql: str
    order: tuple[str, ...] = ()
    regroup: bool = True
    plain: tuple[str, ...] = ()

    def label(self) -> Column:
        return expr(self.partition_sql).cast("string")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`, sorted."""
        return sorted(row[0] for row in df.select(self.label()).distinct().collect())


def monthly_layout(date_col: str = "date") -> TableLayout:
    """Partition by month, for tables whose changes cluster in time. Sorting by date enables data skipping."""
    return TableLayout(
        f"substring(cast({date_col} AS string), 1, 7)", order=(date_col,)
    )


def wide_monthly_layout(plain: Sequence[str]) -> TableLayout:
    """Partition like `monthly_layout`, for rows that are too wide to shuffle or sort again."""
    return TableLayout(
        monthly_layout().partition_sql, regroup=False, plain=tuple(plain)
    )


def household_bucket_layout(num_buckets: int) -> TableLayout:
    """Hash-partition by household into `num_buckets` partitions."""
    return TableLayout(
        f"pmod(xxhash64(household_id), {num_buckets})", order=("household_id",)
    )


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, not yet visible to readers: its schema and the directory of each partition."""

    schema: StructType
    folders: Mapping[str, str]

    def only(self, partition: str) -> StagedWrite:
        selected_dirs = (
            {partition: self.folders[partition]} if partition in self.folders else {}
        )
        return StagedWrite(self.schema, selected_dirs)


class Table:
    """A versioned Parquet table. With a `layout`, changes rewrite only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._root = HadoopPath(spark, path)

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits, using binary search because streaming jobs create so many."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata, such as writer progress, recorded since the last replace."""
        return self._head()["notes"]

    def folders(self) -> dict[str, list[str]]:
        """Return the current directories of each partition. A partition can have several after appends."""
        return {
            partition: [f"{self._root.path}/{data_dir}" for data_dir in data_dirs]
            for partition, data_dirs in self._head()["folders"].items()
        }

    def superseded_folders(self) -> list[str]:
        """Return the directories that the current version does not reference, for a retention policy to expire."""
        active_dirs = {
            data_dir for data_dirs in self.folders().values() for data_dir in data_dirs
        }
        all_dirs = []
        for write_dir in (
            self._root / name for name in self._root.names() if name.startswith("rows-")
        ):
            partition_dirs = [
                f"{write_dir.path}/{name}"
                for name in write_dir.names()
                if name.startswith(f"{PARTITION_COLUMN}=")
            ]
            all_dirs += partition_dirs or [write_dir.path]
        return [data_dir for data_dir in all_dirs if data_dir not in active_dirs]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        latest_commit = self._head()
        if not latest_commit["version"]:
            raise FileNotFoundError(f"no table at {self._root.path}")
        selected_dirs = [
            data_dir
            for partition, data_dirs in latest_commit["folders"].items()
            if partitions is None or partition in partitions
            for data_dir in data_dirs
        ]
        return self._scan(StructType.fromJson(latest_commit["schema"]), selected_dirs)

    def recreate(self, schema: StructType) -> None:
        """Create or replace the table as an empty table with the given schema."""
        self.commit(StagedWrite(schema, {}), replacing=self.folders(), notes={})

    def replace(self, df: DataFrame, check: Check | None = None) -> DataFrame:
        """Overwrite the table's data and schema, and return the new snapshot."""
        self.commit(self.stage(df, check), replacing=self.folders(), notes={})
        return self.read()

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows. If the table exists, they must have the same columns and are cast to its types."""
        latest_commit = self._head()
        if latest_commit["version"]:
            schema = StructType.fromJson(latest_commit["schema"]).toNullable()
            if set(df.columns) != set(schema.names):
                raise ValueError(
                    f"{self.path} has the columns {schema.names}, not {df.columns}"
                )
            df = df.to(schema)
        self.commit(self.stage(df), notes=notes)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching `condition` with `df`. Intended for small summary tables."""
        if self.exists():
            df = self.read().filter(~condition.eqNullSafe(True)).unionByName(df)
        self.replace(df)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df`, using all of its columns as the join key."""
        self._rewrite(materialize(keys_df), None)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], delete_if: str | None = None
    ) -> None:
        """Upsert `df`, replacing existing rows that have the same non-null key.

        `delete_if` names a boolean column that flags the rows whose key should be deleted.
        """
        is_new = not self.exists()
        changes_df = df if is_new else materialize(df)
        upserts_df = (
            changes_df.filter(~col(delete_if)).drop(delete_if)
            if delete_if
            else changes_df
        )
        if is_new:
            self.replace(upserts_df)
        else:
            self._rewrite(changes_df.select(*key_cols), upserts_df)

    def replace_groups(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `df`. Both DataFrames should be materialized.

        A partition is rewritten only if its matching rows change. Changes are detected by row count
        and a 64-bit checksum, which avoids shuffling rows to compare them.
        """
        existing_df = self.read().join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
        partition_expr = self.layout.label() if self.layout else lit(_DEFAULT_PARTITION)
        count_and_checksum = count("*"), bit_xor(xxhash64(*df.columns))
        old_stats, new_stats = (
            set(side.groupBy(partition_expr).agg(*count_and_checksum).collect())
            for side in (existing_df, df)
        )
        if affected_partitions := sorted(
            {partition for partition, *_ in old_stats ^ new_stats}
        ):
            self._rewrite(
                keys_df,
                df.filter(partition_expr.isin(affected_partitions)),
                affected_partitions,
            )

    def stage(self, df: DataFrame, check: Check | None = None) -> StagedWrite:
        """Write `df` without committing it, and validate the written data with `check`."""
        return self._write(self._grouped(df), check)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.schema, staged.folders.values())

    def commit(
        self,
        staged: StagedWrite,
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing`, add the staged files and set `notes` if given."""
        latest_commit = self._head()
        partition_dirs = {
            name: data_dirs
            for name, data_dirs in latest_commit["folders"].items()
            if name not in replacing
        }
        layout = self.layout.partition_sql if self.layout else None
        if partition_dirs and latest_commit["layout"] != layout:
            raise ValueError(
                f"{self._root.path} is partitioned by {latest_commit['layout']}, not {layout}"
            )
        for partition, data_dir in staged.folders.items():
            partition_dirs[partition] = [*partition_dirs.get(partition, []), data_dir]
        version = latest_commit["version"] + 1
        self._commit_file(version).create_json(
            {
                "version": version,
                "schema": staged.schema.jsonValue(),
                "layout": layout,
                "folders": partition_dirs,
                "notes": latest_commit["notes"] if notes is None else notes,
            }
        )

    def _rewrite(
        self,
        keys_df: DataFrame,
        replacement_df: DataFrame | None,
        affected_partitions: Collection[str] = (),
    ) -> None:
        affected_partitions = affected_partitions or (
            self.layout.partitions_of(keys_df) if self.layout else [_DEFAULT_PARTITION]
        )
        output_df = self._without(self.read(affected_partitions), keys_df)
        if replacement_df is not None:
            output_df = output_df.unionByName(
                self._grouped(replacement_df), allowMissingColumns=True
            )
        self.commit(self._write(output_df), replacing=affected_partitions)

    def _without(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join the existing rows against `keys_df`, keeping them clustered by partition for writing.

        A broadcast join preserves the input clustering, so no shuffle is needed. If the keys are too large to
        broadcast, their first column may still have low cardinality; then only rows with those values are shuffled.
        """

        def anti_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return df.join(lookup_df, lookup_df.columns, "left_anti").select(
                existing_df.columns
            )

        if (lookup_df := broadcast_if_small(keys_df)) is not keys_df:
            return anti_join(existing_df, lookup_df)
        key_prefixes_df = materialize(keys_df.select(keys_df.columns[0]).distinct())
        if (lookup_df := broadcast_if_small(key_prefixes_df)) is key_prefixes_df:
            return self._grouped(anti_join(existing_df, keys_df))
        candidates_df = existing_df.join(lookup_df, lookup_df.columns, "left_semi")
        return anti_join(existing_df, lookup_df).union(
            self._grouped(anti_join(candidates_df, keys_df))
        )

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition. Spark splits any partition that is too large for one task."""
        if not self.layout or not self.layout.regroup:
            return df
        df_with_partition = df.withColumn(PARTITION_COLUMN, self.layout.label())
        return df_with_partition.hint("rebalance", PARTITION_COLUMN).drop(
            PARTITION_COLUMN
        )

    def _write(self, df: DataFrame, check: Check | None = None) -> StagedWrite:
        with (self._root / "rows").staging() as staging_dir:
            dir_name = staging_dir.path.rpartition("/")[2]
            if self.layout:
                self._write_partitions(df, staging_dir.path)
                partition_dirs = {
                    entry.partition("=")[2]: f"{dir_name}/{entry}"
                    for entry in staging_dir.names()
                }
            else:
                df.write.parquet(staging_dir.path, compression=_COMPRESSION)
                partition_dirs = {_DEFAULT_PARTITION: dir_name}
            if check:
                check(self._scan(df.schema, partition_dirs.values()))
        return StagedWrite(df.schema, partition_dirs)

    def _write_partitions(self, df: DataFrame, path: str) -> None:
        df_with_partition = df.withColumn(PARTITION_COLUMN, self.layout.label())
        options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in self.layout.plain
        }

        def write_parquet(output_df: DataFrame) -> None:
            output_df.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(
                path, compression=_COMPRESSION
            )

        if self.layout.order:
            write_parquet(
                df_with_partition.sortWithinPartitions(
                    PARTITION_COLUMN, *self.layout.order
                )
            )
        else:
            with unsorted_writes(df.sparkSession):
                write_parquet(df_with_partition)

    def _scan(self, schema: StructType, data_dirs: Collection[str]) -> DataFrame:
        paths = [f"{self._root.path}/{data_dir}" for data_dir in data_dirs]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _head(self) -> dict[str, Any]:
        version = self.version()
        return (
            self._commit_file(version).read_json()
            if version
            else {"version": 0, "folders": {}, "notes": {}}
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return self._root / f"commits/{version:010d}.json"
