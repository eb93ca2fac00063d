"""Compare saved models on the same held-out test set."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from demandcast.errors import ModelError
from demandcast.functions import metrics
from demandcast.ml.forecaster import Forecaster
from demandcast.ml.schedule import TrainingSettings
from demandcast.session import materialize


def compare_models(
    saved_models: DataFrame, test_df: DataFrame, models_per_pass: int = 32
) -> DataFrame:
    """Return each model's metrics, `rank` and count of households where it beats the persistence baseline.

    Models are fetched and sent to executors in batches of `models_per_pass`, regardless of the total.
    """
    model_batches = batched(saved_models.toLocalIterator(), models_per_pass)
    batch_results = [
        materialize(_score_models(batch, test_df)) for batch in model_batches
    ]
    if not batch_results:
        raise ModelError("there is no saved model")
    rank = row_number().over(Window.orderBy("mae", desc("model_id")))
    return reduce(DataFrame.union, batch_results).withColumn("rank", rank)


def _score_models(model_records: Sequence[Row], test_df: DataFrame) -> DataFrame:
    forecasts = (
        struct(
            lit(record.model_id).cast("bigint").alias("model_id"),
            Forecaster.from_record(record, TrainingSettings.hidden)
            .prediction()
            .alias("y_pred"),
        )
        for record in model_records
    )
    base_cols = ("household_id", "consumption", "y_next")
    scored = test_df.select(*base_cols, array(*forecasts).alias("forecasts")).select(
        *base_cols, inline("forecasts")
    )

    # Compute overall and per-household metrics in one aggregation to avoid shuffling individual rows.
    aggs = {
        "n_test": count("*"),
        "mae": metrics.mae(),
        "baseline_mae": metrics.baseline_mae(),
        "r2": metrics.r2(),
    }
    is_overall = col("household_id").isNull()
    return (
        scored.groupingSets(
            [["model_id"], ["model_id", "household_id"]], "model_id", "household_id"
        )
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .groupBy("model_id")
        .agg(
            *(F.max(when(is_overall, col(name))).alias(name) for name in aggs),
            count_if(~is_overall & (col("mae") < col("baseline_mae"))).alias(
                "households_won"
            ),
        )
    )
