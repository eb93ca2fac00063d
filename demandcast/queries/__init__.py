"""Predefined queries over a directory of raw Parquet tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
tables or models also take an `output_dir`, which defaults to a new subdirectory of
`spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandcast.queries import consumption, feature_tables, models, quality, streams
