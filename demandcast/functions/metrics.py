"""Forecast accuracy metrics as aggregate expressions, usable with any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, var_pop, when


def absolute_error(actual: str = "y_next", predicted: str = "y_pred") -> Column:
    return F.abs(col(predicted) - col(actual))


def mae(actual: str = "y_next", predicted: str = "y_pred") -> Column:
    """Mean absolute error."""
    return avg(absolute_error(actual, predicted))


def baseline_mae() -> Column:
    """Mean absolute error of the persistence forecast, which predicts today's value for tomorrow."""
    return mae("y_next", "consumption")


def bias(actual: str = "y_next", predicted: str = "y_pred") -> Column:
    """Mean signed error; positive when the forecast is too high."""
    return avg(col(predicted) - col(actual))


def r2(actual: str = "y_next", predicted: str = "y_pred") -> Column:
    """Coefficient of determination, 1 - SSE/SST.

    Returns null for fewer than two rows. A constant series has zero variance, so
    it scores 1 if every prediction is exact and 0 otherwise.
    """
    error = absolute_error(actual, predicted)
    return (
        when(count(error) < 2, lit(None))
        .when(F.min(actual) == F.max(actual), (F.max(error) == 0).cast("double"))
        .otherwise(1 - try_divide(avg(error * error), var_pop(actual)))
    )
