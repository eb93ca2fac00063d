"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    lit,
    posexplode,
    stddev_pop,
    trunc,
    when,
)

from demandcast.operators.features import MODEL_INPUTS, input_name, unpivot_inputs

# Features with a standard deviation below this are treated as constant: centred but not scaled.
MIN_SCALE = 1e-9


def fit_scalers(train_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's `mean` and `scale`, globally or grouped by `keys`."""
    stddev = stddev_pop("value")
    return (
        unpivot_inputs(train_df, *keys)
        .groupBy(*keys, "position")
        .agg(
            count("*").alias("n_rows"),
            avg("value").alias("mean"),
            when(stddev < MIN_SCALE, 1.0).otherwise(stddev).alias("scale"),
        )
        .select(*keys, input_name(), "n_rows", "mean", "scale")
    )


@dataclass(frozen=True)
class Scaler:
    """Feature names in model input order, with their means and scales."""

    names: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(
        cls, mean: np.ndarray, stddev: np.ndarray, names: Sequence[str] = MODEL_INPUTS
    ) -> Scaler:
        """Build a scaler from the means and standard deviations of the named features."""
        return cls(tuple(names), mean, np.where(stddev < MIN_SCALE, 1.0, stddev))

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler | None:
        """Build a scaler from the `fit_scalers` output for one series, or return None if it is empty."""
        stats = {row.feature: (row.mean, row.scale) for row in stats_df.collect()}
        return (
            cls(MODEL_INPUTS, *np.array([stats[name] for name in MODEL_INPUTS]).T)
            if stats
            else None
        )

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.mean) / self.scale

    def vector(self) -> Column:
        """Return the standardised features as an array column."""
        entries = zip(self.names, self.mean.tolist(), self.scale.tolist(), strict=True)
        return array(*((col(name) - mean) / scale for name, mean, scale in entries))


def input_drift(scaler: Scaler, features: DataFrame) -> DataFrame:
    """Compute each standardised feature's monthly mean and standard deviation (0 and 1 on the training data)."""
    month = trunc("date", "month").alias("month_start")
    feature_name = element_at(lit(list(scaler.names)), col("index") + 1).alias(
        "feature"
    )
    return (
        features.select(month, posexplode(scaler.vector()).alias("index", "value"))
        .groupBy("month_start", "index")
        .agg(
            count("*").alias("n_rows"),
            avg("value").alias("shift"),
            stddev_pop("value").alias("spread"),
        )
        .select("month_start", feature_name, "n_rows", "shift", "spread")
    )
