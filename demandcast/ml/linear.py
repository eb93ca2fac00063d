"""Ridge regression on the next-day delta, solved from moments computed in a single pass.

Monthly means and co-moments can be merged exactly, so a backtest with any number of
refits scans the data once to fit and once to score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id, trunc

from demandcast.functions import metrics
from demandcast.ml.batches import columns_to_matrix
from demandcast.ml.scaling import Scaler
from demandcast.operators.features import MODEL_INPUTS
from demandcast.operators.splits import residual
from demandcast.session import create_small_dataframe

PENALTY = 0.01
TERMS_SCHEMA = "term string, coefficient double, mean double, scale double"

_COLUMNS = (*MODEL_INPUTS, "y_delta")
_MOMENTS_SCHEMA = (
    "month date, n_rows bigint, mean array<double>, products array<double>"
)
# Partial aggregates are merged in this many tasks first, which caps the rows collected per month.
_MERGE_TASKS = 8


@dataclass(frozen=True)
class Moments:
    """Row count, column means and co-moments (summed products of deviations) of the features and `y_delta`."""

    n_rows: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        # Shift by the first row before averaging so that constant columns have exactly zero variance.
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        return cls(len(rows), mean, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        return Moments(
            n_rows,
            self.mean + delta * (other.n_rows / n_rows),
            self.products + other.products + correction,
        )


@dataclass(frozen=True)
class LinearModel:
    scaler: Scaler
    intercept: float
    weights: np.ndarray
    n_rows: int

    @classmethod
    def solve(
        cls, partials: Iterable[Moments], penalty: float = PENALTY
    ) -> LinearModel:
        """Minimise mean squared error plus `penalty` times the squared L2 norm of the standardised weights."""
        moments = reduce(Moments.merge, partials)
        covariance = moments.products / moments.n_rows
        scaler = Scaler.of(moments.mean[:-1], np.sqrt(np.diag(covariance)[:-1]))
        ridge_matrix = covariance[:-1, :-1] / np.outer(
            scaler.scale, scaler.scale
        ) + penalty * np.eye(len(scaler.scale))
        weights = np.linalg.solve(ridge_matrix, covariance[:-1, -1] / scaler.scale)
        return cls(scaler, float(moments.mean[-1]), weights, moments.n_rows)

    def terms(self) -> list[dict]:
        """Return the intercept and each feature's coefficient, mean and scale as `TERMS_SCHEMA` records."""
        entries = zip(
            self.scaler.names,
            self.weights,
            self.scaler.mean,
            self.scaler.scale,
            strict=True,
        )
        feature_terms = (
            dict(zip(("term", "coefficient", "mean", "scale"), entry, strict=True))
            for entry in entries
        )
        return [{"term": "intercept", "coefficient": self.intercept}, *feature_terms]

    def parameters(self) -> dict:
        """Return the parameters in original feature units, as expected by `_prediction_column`."""
        return {
            "intercept": self.intercept,
            "centres": self.scaler.mean,
            "slopes": self.weights / self.scaler.scale,
        }

    def score(self, features: DataFrame) -> DataFrame:
        """Add `y_pred` using a native column expression."""
        literals = {name: lit(value) for name, value in self.parameters().items()}
        return features.withColumn("y_pred", _prediction_column(**literals))


def monthly_moments(features: DataFrame) -> dict[date, Moments]:
    """Compute the moments for each month, keyed by month start date."""

    def batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[date, Moments]]:
        for batch in batches:
            rows = columns_to_matrix(batch, _COLUMNS)
            months = batch["month"].to_numpy(zero_copy_only=False)
            for month in np.unique(months):
                yield month.item(), Moments.of(rows[months == month])

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(
            _merge_moments(
                _deserialize_moments(
                    record for batch in batches for record in batch.to_pylist()
                )
            )
        )

    df = features.select(
        trunc("date", "month").alias("month"),
        *MODEL_INPUTS,
        residual().alias("y_delta"),
    )
    partials = df.mapInArrow(
        lambda batches: _serialize_moments(_merge_moments(batch_moments(batches))),
        _MOMENTS_SCHEMA,
    )
    # Unlike round-robin, partitioning by source partition id is deterministic across task retries.
    repartitioned = partials.withColumn("task", spark_partition_id()).repartitionById(
        _MERGE_TASKS, "task"
    )
    merged = repartitioned.mapInArrow(merge_batches, _MOMENTS_SCHEMA)
    return _merge_moments(_deserialize_moments(merged.collect()))


def fit_linear(train_df: DataFrame, penalty: float = PENALTY) -> LinearModel | None:
    """Fit a single ridge model on all rows, or return None if the input is empty."""
    moments = monthly_moments(train_df)
    return LinearModel.solve(moments.values(), penalty) if moments else None


def backtest(
    features: DataFrame, month_starts: Sequence[date], penalty: float = PENALTY
) -> DataFrame:
    """Run an expanding-window backtest: for each month, refit on all earlier rows and evaluate on that month."""
    moments = monthly_moments(features.filter(col("date") < max(month_starts)))
    model_records = []
    for month in month_starts:
        if train_moments := [
            partial for start, partial in sorted(moments.items()) if start < month
        ]:
            model = LinearModel.solve(train_moments, penalty)
            model_records.append(
                {"month_start": month, "n_train": model.n_rows, **model.parameters()}
            )
    schema = "month_start date, n_train bigint, intercept double, centres array<double>, slopes array<double>"
    models = create_small_dataframe(features.sparkSession, model_records, schema)
    return (
        features.withColumn("month_start", trunc("date", "month"))
        .join(broadcast(models), "month_start")
        .withColumn(
            "y_pred",
            _prediction_column(col("intercept"), col("centres"), col("slopes")),
        )
        .groupBy("month_start", "n_train")
        .agg(
            count("*").alias("n_test"),
            metrics.mae().alias("model_mae"),
            metrics.baseline_mae().alias("baseline_mae"),
        )
    )


def _prediction_column(intercept: Column, centres: Column, slopes: Column) -> Column:
    terms = (
        slopes[i] * (col(name) - centres[i]) for i, name in enumerate(MODEL_INPUTS)
    )
    return col("consumption") + sum(terms, intercept)


def _merge_moments(partials: Iterable[tuple[date, Moments]]) -> dict[date, Moments]:
    merged: dict[date, Moments] = {}
    for month, partial in partials:
        merged[month] = merged[month].merge(partial) if month in merged else partial
    return merged


def _serialize_moments(
    moments_by_month: dict[date, Moments],
) -> Iterator[pa.RecordBatch]:
    for month, moments in moments_by_month.items():
        yield pa.record_batch(
            {
                "month": [month],
                "n_rows": [moments.n_rows],
                "mean": [moments.mean],
                "products": [moments.products.ravel()],
            }
        )


def _deserialize_moments(records: Iterable) -> Iterator[tuple[date, Moments]]:
    for record in records:
        products = np.reshape(record["products"], (len(_COLUMNS), len(_COLUMNS)))
        yield record["month"], Moments(
            record["n_rows"], np.array(record["mean"]), products
        )
