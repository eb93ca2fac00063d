"""Tests that saved models can be reloaded by another job and match a reference forward pass."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from demandcast.ml.schedule import TrainingSettings
from demandcast.operators.features import (
    MODEL_INPUTS,
    latest_inputs,
    build_model_features,
)
from demandcast.plans import training
from demandcast.plans.study import Study
from demandcast.queries import models
from demandcast.schemas import HOUSEHOLD_KEY, READING_KEY, WEATHER_MEASURES
from tests.by_hand import predict_network_change
from tests.comparison import assert_same_rows

FAST_TRAINING_SETTINGS = TrainingSettings(max_epochs=3, start_rate=0.01)


def compute_expected_forecasts(model_record, features_pdf):
    return (
        features_pdf.consumption
        + np.nan_to_num(predict_network_change(model_record, features_pdf))
    ).to_numpy()


def to_sorted_pandas(df):
    return df.orderBy(*READING_KEY).toPandas()


def test_each_feature_set_trains_on_its_own_columns(spark, small_dir):
    result_df = models.feature_sets_train(spark, small_dir)
    assert dict(result_df.select("feature_set", "inputs").distinct().collect()) == {
        "standard": list(MODEL_INPUTS),
        "no_weather": [name for name in MODEL_INPUTS if name not in WEATHER_MEASURES],
        "day_flags": [*MODEL_INPUTS, "is_weekend", "is_holiday"],
    }
    columns = "date", "y_pred", "baseline_mae", "model_mae"
    standard_df = result_df.where("feature_set = 'standard'").select(*columns)
    assert_same_rows(
        standard_df, models.train_and_evaluate(spark, small_dir).select(*columns)
    )


def test_added_column_is_used_in_training_and_feature_importance(
    spark, small_dir, warehouse
):
    features_df = build_model_features(Study(spark, small_dir).city_input).select(
        "date", "consumption", "y_next", "lag_1"
    )
    warehouse.publish(
        "features_daily",
        features_df.withColumn("a.hint", col("y_next") - col("consumption")),
    )
    metrics = training.train_and_evaluate(warehouse).first()
    assert metrics.model_mae < metrics.baseline_mae / 5
    assert warehouse.read("city_importance").orderBy("rank").first().feature == "a.hint"


def test_households_are_scored_by_their_own_saved_networks(spark, odd_dir, warehouse):
    study = Study(spark, odd_dir)
    training.train_per_series_models(
        warehouse,
        "household",
        study.household_split,
        HOUSEHOLD_KEY,
        FAST_TRAINING_SETTINGS,
    )
    scored_pdf = to_sorted_pandas(
        models.household_networks_score(spark, odd_dir, warehouse.folder)
    )
    latest_df = latest_inputs(study.readings, study.weather).drop("recent")
    inputs_pdf = to_sorted_pandas(
        study.household_features.unionByName(latest_df, allowMissingColumns=True)
    )
    shared_columns = [*READING_KEY, "consumption", "y_next"]
    pd.testing.assert_frame_equal(
        scored_pdf[shared_columns], inputs_pdf[shared_columns]
    )

    models_df = warehouse.read("household_models")
    networks = dict(models_df.select("household_id", "model").dropna().collect())
    for household_id, pdf in inputs_pdf.groupby("household_id"):
        expected = (
            compute_expected_forecasts(networks[household_id], pdf)
            if household_id in networks
            else pdf.consumption.to_numpy()
        )
        assert scored_pdf.y_pred[pdf.index].to_numpy() == pytest.approx(
            expected, nan_ok=True
        )
    uses_network = inputs_pdf.household_id.isin(networks) & inputs_pdf[
        list(MODEL_INPUTS)
    ].notna().all(axis=1)
    assert uses_network.any() and uses_network.equals(scored_pdf.method == "network")

    warehouse.publish(
        "household_models",
        models_df.withColumn("model", col("model").withField("w3", lit([1.0]))),
    )
    with pytest.raises(PySparkException, match="w3 has 1 entries"):
        models.household_networks_score(spark, odd_dir, warehouse.folder)
