"""Independent reference implementations of the queries, in DuckDB SQL over the raw tables.

The tests compare each query with its reference SQL. The files support two macros: `${name}`
expands to the statement in `name.sql`, and `EXACT_MEAN(value, places)` to an aggregate that
casts each value to nine decimal places and rounds the mean once, half away from zero.

Valid values are identified by a cast to DECIMAL(18,9) rather than a comparison, because DuckDB
may evaluate comparisons from Parquet statistics, which exclude NaN.
"""

import re
from importlib.resources import files
from string import Template

_EXACT_MEAN_PATTERN = re.compile(r"EXACT_MEAN\((\w+), (\d)\)")


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql` and expand its macros."""
    return expand_macros((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))


def expand_macros(sql: str) -> str:
    """Expand the `${name}` and `EXACT_MEAN` macros in a SQL string."""
    template = Template(
        _EXACT_MEAN_PATTERN.sub(
            lambda match: _build_exact_mean_sql(match[1], int(match[2])), sql
        )
    )
    return template.substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )


def _build_exact_mean_sql(column: str, scale: int) -> str:
    total = f"sum((({column})::DECIMAL(28,9) * 1000000000)::HUGEINT)"
    divisor = f"(count({column})::HUGEINT * {10 ** (9 - scale)})"
    unscaled_mean = (
        f"sign({total}) * ((2 * abs({total}) + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    return f"(({unscaled_mean})::BIGINT * {10**-scale:.{scale}f})"
