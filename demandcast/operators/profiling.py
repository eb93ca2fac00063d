"""Column profiling and type inference for CSV files with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bool_or,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from demandcast.functions.dates import DAY_PATTERN, TIME_PATTERN
from demandcast.functions.numbers import NUMBER_PATTERN, strict_cast
from demandcast.operators.cleaning import column_named

# Bit flags for the types a string can be parsed as, narrowest first.
_INTEGER, _DOUBLE, _DATE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_NAMES = {
    _INTEGER: "integer",
    _DOUBLE: "double",
    _DATE: "date",
    _TIMESTAMP: "timestamp",
}
_ZONE = r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])"
_FRACTION_AND_ZONE = rf"(?:\.[0-9]+)?{_ZONE}?"


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Return each column's null count and the narrowest type that fits all its values.

    All rows are scanned in a single aggregation. Spark's schema inference would need a separate
    pass and treats strings such as '7d' as numbers.
    """
    column_profiles = []
    for position, name in enumerate(raw_df.columns, start=1):
        column = column_named(name)
        column_profiles.append(
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                _narrowest_type(column).alias("inferred_type"),
                count("*").alias("n_rows"),
                count_if(column.isNull()).alias("n_empty"),
            )
        )
    return raw_df.agg(array(*column_profiles).alias("entries")).select(
        inline("entries")
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column to its inferred type, at the cost of one extra pass.

    No value is lost: integers beyond 64 bits become decimals or remain strings, and a timestamp
    column with any time zone offset is cast to `timestamp` rather than `timestamp_ntz`.
    """
    columns = raw_df.columns
    dtypes = raw_df.agg(*(_spark_type(column_named(name)) for name in columns)).first()
    casts = {
        name: strict_cast(column_named(name), dtype, name)
        for name, dtype in zip(columns, dtypes, strict=True)
    }
    return raw_df.withColumns(casts)


def _narrowest_type(column: Column) -> Column:
    common_mask = bit_and(_compatible_types_mask(column))
    return coalesce(
        *(
            when(common_mask.bitwiseAND(bit) > 0, name)
            for bit, name in _TYPE_NAMES.items()
        ),
        lit("string"),
    )


def _spark_type(column: Column) -> Column:
    lossless_types = (
        when(count(column.try_cast(dtype)) == count(column), dtype)
        for dtype in ("bigint", "decimal(38,0)")
    )
    timestamp_type = when(
        bool_or(column.rlike(rf"{_ZONE} *\z")), "timestamp"
    ).otherwise("timestamp_ntz")
    inferred_type = _narrowest_type(column)
    integer_case = when(
        inferred_type == "integer", coalesce(*lossless_types, lit("string"))
    )
    return integer_case.when(inferred_type == "timestamp", timestamp_type).otherwise(
        inferred_type
    )


def _compatible_types_mask(column: Column) -> Column:
    def matches(pattern: str) -> Column:
        return column.rlike(rf"\A *(?:{pattern}) *\z")

    is_valid_date = column.try_cast("date").isNotNull()
    return (
        when(matches(r"[+-]?[0-9]+"), _INTEGER | _DOUBLE)
        .when(matches(rf"{NUMBER_PATTERN}|(?i:nan|[+-]?inf(?:inity)?)"), _DOUBLE)
        .when(matches(DAY_PATTERN) & is_valid_date, _DATE | _TIMESTAMP)
        .when(
            matches(rf"{DAY_PATTERN}{TIME_PATTERN}{_FRACTION_AND_ZONE}")
            & is_valid_date,
            _TIMESTAMP,
        )
        .when(column.isNotNull(), 0)
    )
