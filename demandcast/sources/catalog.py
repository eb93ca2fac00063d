"""Register stored tables in the Spark SQL catalog."""

from pyspark.sql import SparkSession

from demandcast.sources.files import HadoopPath
from demandcast.sources.tables import PARTITION_COLUMN, Table


class Catalog:
    """A catalog database. Its tables are external, so dropping one never deletes data files."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not database.isidentifier():
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {self._literal(location)}"
        )

    def declare_table(self, name: str, table: Table) -> None:
        """Drop and recreate an external table with the stored table's schema, pointing at its current files."""
        full_name = f"{self.database}.{name}"
        if (
            self.spark.catalog.tableExists(full_name)
            and self.spark.catalog.getTable(full_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{full_name} exists and is not an external table, so it is left alone"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {full_name}")

        schema_ddl = table.read().schema.toDDL()
        partition_dirs = table.folders()
        create_sql = f"CREATE TABLE {full_name} ({schema_ddl}) USING parquet"
        empty_dir = HadoopPath(self.spark, f"{table.path}/empty")
        empty_dir.make_folder()
        empty_location = self._literal(empty_dir.path)
        if not partition_dirs:
            self.spark.sql(f"{create_sql} LOCATION {empty_location}")
        elif table.layout is None:
            [[data_dir]] = partition_dirs.values()
            self.spark.sql(f"{create_sql} LOCATION {self._literal(data_dir)}")
        else:
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({PARTITION_COLUMN} string) LOCATION {empty_location}"
            )
            partition_clauses = (
                f"PARTITION ({PARTITION_COLUMN} = '{partition}') LOCATION {self._literal(data_dir)}"
                for partition, [data_dir] in partition_dirs.items()
            )
            self.spark.sql(f"ALTER TABLE {full_name} ADD {' '.join(partition_clauses)}")

    def declare_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def _literal(self, path: str) -> str:
        escaped = (
            HadoopPath(self.spark, path)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"
