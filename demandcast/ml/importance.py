"""Permutation importance: the increase in model error when one feature is shuffled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, lit, row_number

from demandcast.ml.batches import columns_to_matrix, list_array_to_matrix
from demandcast.ml.forecaster import Forecaster
from demandcast.operators.cleaning import column_named
from demandcast.operators.features import MODEL_INPUTS
from demandcast.operators.splits import with_random_position
from demandcast.session import materialize


def permutation_importance(
    model: Forecaster, df: DataFrame, key_cols: Sequence[str], seed: int = 42
) -> DataFrame:
    """For each feature, return the model's MAE, its MAE with that feature permuted, and the difference.

    Joining two independent random orderings on position gives a uniform permutation of the whole
    table. Each feature in turn is replaced with its value from the paired row, so one join covers
    all features. The base `consumption` that the predicted delta is added to is not permuted.
    """
    names = model.scaler.names
    df = materialize(
        df.select(
            *key_cols,
            "consumption",
            "y_next",
            array(*map(column_named, names)).alias("own")
        )
    )
    permuted_df = with_random_position(df, key_cols, seed + 1).select(
        "position", col("own").alias("donated")
    )
    paired_df = (
        with_random_position(df, key_cols, seed)
        .drop(*key_cols)
        .join(permuted_df, "position")
    )

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first mask is the unpermuted baseline; each of the others permutes one feature.
        masks = np.eye(len(names) + 1, dtype=bool)[:, 1:]
        for batch in batches:
            original, permuted = list_array_to_matrix(
                batch["own"]
            ), list_array_to_matrix(batch["donated"])
            consumption, actual = columns_to_matrix(batch, ("consumption", "y_next")).T
            forecasts = (
                consumption + model.change(np.where(mask, permuted, original))
                for mask in masks
            )
            baseline_error, *permuted_errors = (
                float(np.abs(actual - forecast).sum()) for forecast in forecasts
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature": name,
                        "n_rows": batch.num_rows,
                        "intact": baseline_error,
                        "shuffled": error,
                    }
                    for name, error in zip(names, permuted_errors, strict=True)
                ]
            )

    return (
        paired_df.mapInArrow(
            sum_errors, "feature string, n_rows bigint, intact double, shuffled double"
        )
        .groupBy("feature")
        .agg(
            (F.sum("intact") / F.sum("n_rows")).alias("model_mae"),
            (F.sum("shuffled") / F.sum("n_rows")).alias("shuffled_mae"),
        )
        .withColumn("importance", col("shuffled_mae") - col("model_mae"))
    )


def top_features(
    importances: DataFrame, top_n: int = 10, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the `top_n` most important features with their `rank`, breaking ties by order in `inputs`."""
    sort_keys = (desc("importance"), array_position(lit(list(inputs)), col("feature")))
    rank = row_number().over(Window.orderBy(*sort_keys))
    top_df = importances.orderBy(*sort_keys).limit(top_n)
    return top_df.select(
        rank.alias("rank"), "feature", "importance", "shuffled_mae", "model_mae"
    )
