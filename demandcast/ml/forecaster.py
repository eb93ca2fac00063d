"""Validation, versioning and scoring for a trained network and its scaler."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, localtimestamp

from demandcast.errors import ModelError
from demandcast.ml.batches import list_array_to_matrix
from demandcast.ml.network import Network
from demandcast.ml.scaling import Scaler
from demandcast.ml.schedule import TrainingSettings
from demandcast.operators.cleaning import column_named
from demandcast.operators.features import MODEL_INPUTS
from demandcast.schemas import MODEL_FIELDS
from demandcast.session import create_small_dataframe
from demandcast.sources.tables import Table

_WEIGHT_FIELDS = ("w1", "b1", "w2", "b2", "w3", "b3")


@dataclass(frozen=True)
class Forecaster:
    """Predicts next-day consumption as today's consumption plus a learned delta."""

    scaler: Scaler
    network: Network

    @classmethod
    def from_record(
        cls,
        record: Mapping[str, Any],
        hidden: tuple[int, int] | None = None,
        inputs: Collection[str] | None = None,
    ) -> Forecaster:
        """Validate and deserialize a saved model. Without `hidden`, layer sizes are inferred from the biases.

        The model may use any columns in `inputs`. If `inputs` is omitted, it must use `MODEL_INPUTS`.
        """
        hidden_1, hidden_2 = hidden or (
            len(record["b1"] or ()),
            len(record["b2"] or ()),
        )
        feature_names = tuple(record["feature_names"] or ())
        n_features = (
            len(MODEL_INPUTS) if inputs is None else max(len(set(feature_names)), 1)
        )
        if len(feature_names) != n_features:
            raise ModelError(
                f"feature_names has {len(feature_names)} entries, not {n_features}"
            )
        if unknown := [
            name for name in feature_names if name not in (inputs or MODEL_INPUTS)
        ]:
            raise ModelError(f"unknown inputs: {unknown}")

        def parse_array(field: str, expected_length: int) -> np.ndarray:
            values = np.array(record[field], dtype=float, ndmin=1)
            if len(values) != expected_length:
                raise ModelError(
                    f"{field} has {len(values)} entries, not {expected_length}"
                )
            if not np.isfinite(values).all():
                raise ModelError(f"{field} holds a null or non-finite number")
            return values

        scale = parse_array("scaler_scale", n_features)
        scaler = Scaler(
            feature_names,
            parse_array("scaler_mean", n_features),
            np.where(scale == 0, 1.0, scale),
        )
        expected_lengths = (
            n_features * hidden_1,
            hidden_1,
            hidden_1 * hidden_2,
            hidden_2,
            hidden_2,
            1,
        )
        weights = np.concatenate(
            list(map(parse_array, _WEIGHT_FIELDS, expected_lengths))
        )
        return cls(scaler, Network((n_features, hidden_1, hidden_2, 1), weights))

    def record(self) -> dict[str, Any]:
        """Serialize the model to a record matching `MODEL_FIELDS`."""
        params = [
            param.ravel().tolist() for layer in self.network.layers() for param in layer
        ]
        return {
            "feature_names": list(self.scaler.names),
            "scaler_mean": self.scaler.mean.tolist(),
            "scaler_scale": self.scaler.scale.tolist(),
            **dict(zip(_WEIGHT_FIELDS, [*params[:-1], params[-1][0]], strict=True)),
        }

    def change(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the consumption delta from unscaled features ordered as in `scaler.names`."""
        return self.network.predict(self.scaler.apply(inputs))

    def prediction(self) -> Column:
        """Return the forecast as a column expression, which is null if any feature is null."""

        @arrow_udf("double")
        def predicted_change(inputs: pa.Array) -> pa.Array:
            return pa.array(self.change(list_array_to_matrix(inputs)), from_pandas=True)

        return col("consumption") + predicted_change(
            array(*map(column_named, self.scaler.names))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add `y_pred` without triggering a shuffle or blocking predicate pushdown."""
        return features.withColumn("y_pred", self.prediction())


def load_latest_model(
    saved_models: DataFrame,
    hidden: tuple[int, int] | None = TrainingSettings.hidden,
    inputs: Collection[str] | None = None,
) -> Forecaster:
    """Load the model with the highest `model_id`, validating it with `Forecaster.from_record`."""
    row = saved_models.orderBy(desc("model_id")).first()
    if row is None:
        raise ModelError("there is no saved model")
    return Forecaster.from_record(row, hidden, inputs)


def save_model(
    registry: Table, model: Forecaster, predecessors: DataFrame | None = None
) -> Forecaster:
    """Append a model to the registry as the next version and return the reloaded model.

    If the table does not exist yet, any `predecessors` are written in the same commit.
    """
    existing_df = registry.read() if registry.exists() else predecessors
    latest_id = (
        None if existing_df is None else existing_df.agg(F.max("model_id")).first()[0]
    )
    model_id = lit((latest_id or 0) + 1).cast("bigint").alias("model_id")
    model_df = create_small_dataframe(registry.spark, [model.record()], MODEL_FIELDS)
    versioned_df = model_df.select(model_id, localtimestamp().alias("saved_at"), "*")
    registry.append(
        versioned_df
        if registry.exists() or existing_df is None
        else existing_df.unionByName(versioned_df)
    )
    return load_latest_model(registry.read(), hidden=None, inputs=model.scaler.names)
