"""Tests for the held-out accuracy and documented properties of the training jobs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from demandcast.ml.forecaster import load_latest_model
from demandcast.operators.features import MODEL_INPUTS
from demandcast.operators.splits import FIT, TEST, VALIDATION, filter_by_roles
from demandcast.plans import training
from demandcast.plans.study import Study
from demandcast.plans.warehouse import Warehouse
from demandcast.queries import models
from demandcast.session import materialize
from demandcast.sources.inputs import read_input
from tests.by_hand import mae, predict_network_change, fit_reference_ridge
from tests.comparison import assert_same_rows


def with_distorted_test_rows(split_df):
    is_test = col("role") == TEST
    return split_df.withColumns(
        {name: when(is_test, 99.0).otherwise(col(name)) for name in ("y_next", "lag_1")}
    )


@pytest.fixture(scope="module")
def city_split(spark, medium_dir):
    return materialize(Study(spark, medium_dir).city_split)


@pytest.fixture(scope="module")
def city(spark, medium_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("city")))
    models.train_and_evaluate(spark, medium_dir, warehouse.folder)
    return warehouse


def test_saved_city_model_reproduces_published_forecasts_and_beats_persistence(
    city, city_split
):
    predictions_pdf = city.read("city_predictions").orderBy("date").toPandas()
    test_pdf = filter_by_roles(city_split, TEST).orderBy("date").toPandas()
    expected = test_pdf.consumption + predict_network_change(
        city.read("city_models").first(), test_pdf
    )
    assert predictions_pdf.y_pred.tolist() == pytest.approx(expected.tolist(), abs=1e-9)

    r2 = 1 - (
        (predictions_pdf.y_next - predictions_pdf.y_pred) ** 2
    ).mean() / predictions_pdf.y_next.var(ddof=0)
    [metrics] = (
        predictions_pdf[["baseline_mae", "model_mae", "r2"]]
        .drop_duplicates()
        .to_numpy()
    )
    assert metrics == pytest.approx(
        [mae(predictions_pdf, "consumption"), mae(predictions_pdf), r2]
    )
    assert mae(predictions_pdf) < mae(predictions_pdf, "consumption")


def test_city_model_uses_best_epoch_weights_and_training_set_scaler(city, city_split):
    model = city.read("city_models").first()
    history_pdf = city.read("city_history").orderBy("epoch").toPandas()
    val_pdf = filter_by_roles(city_split, VALIDATION).toPandas()
    [best] = history_pdf[history_pdf.is_best == 1].itertuples()
    assert np.abs(
        predict_network_change(model, val_pdf) - val_pdf.y_delta
    ).mean() == pytest.approx(history_pdf.val_mae.min())
    assert (
        best.val_mae == history_pdf.val_mae.min()
        and len(history_pdf) == best.epoch + 15
    )
    assert history_pdf.loss.iloc[-1] < history_pdf.loss.iloc[0]

    inputs_pdf = filter_by_roles(city_split, FIT, VALIDATION).toPandas()[
        list(MODEL_INPUTS)
    ]
    assert model.scaler_mean == pytest.approx(inputs_pdf.mean().tolist())
    assert model.scaler_scale == pytest.approx(inputs_pdf.std(ddof=0).tolist())


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (models.training_history, "city_history"),
        (models.feature_importance, "city_importance"),
        (models.city_forecast_report, "city_chart"),
    ],
)
def test_city_training_is_deterministic(spark, medium_dir, city, query, table):
    assert_same_rows(query(spark, medium_dir), city.read(table))


def test_day_of_week_features_rank_highest_in_city_model(city):
    importance_pdf = city.read("city_importance").orderBy("rank").toPandas()
    assert (
        importance_pdf["rank"].tolist() == list(range(1, 11))
        and importance_pdf.importance.is_monotonic_decreasing
    )
    assert (
        set(importance_pdf.feature[:2]) == {"dow_sin", "dow_cos"}
        and importance_pdf.importance[0] > 0
    )


def test_city_training_ignores_test_rows_and_row_order(city, city_split):
    distorted_df = with_distorted_test_rows(city_split).repartition(5)
    weights = training.fit_city_network(distorted_df).model.network.weights
    assert (
        weights == load_latest_model(city.read("city_models")).network.weights
    ).all()


def test_tuning_saves_candidate_with_lowest_validation_error(
    warehouse, city, city_split
):
    scores_pdf = training.tune_city_network(warehouse, city_split).toPandas()
    [best] = scores_pdf[scores_pdf.is_best == 1].itertuples()
    assert (
        len(scores_pdf) == 9
        and scores_pdf.epochs.between(16, 200).all()
        and scores_pdf.test_mae.count() == 1
    )
    assert best.val_mae == scores_pdf.val_mae.min() < best.baseline_val_mae

    test_pdf = filter_by_roles(city_split, TEST).toPandas()
    model = warehouse.read("city_models").first()
    assert len(model.b1) == best.hidden_1
    assert best.test_mae == pytest.approx(
        np.abs(predict_network_change(model, test_pdf) - test_pdf.y_delta).mean()
    )
    [default_val_mae] = scores_pdf.query(
        "hidden_1 == 64 and start_rate == 0.001"
    ).val_mae
    assert default_val_mae == city.read("city_history").agg(F.min("val_mae")).first()[0]


def test_area_networks_beat_persistence_and_reproduce_forecasts_after_reload(
    spark, small_dir, warehouse
):
    predictions_pdf = models.area_networks_train(
        spark, small_dir, warehouse.folder
    ).toPandas()
    rescored_pdf = models.area_networks_score(
        spark, small_dir, warehouse.folder
    ).toPandas()
    assert warehouse.table("area_models").version() == 1
    assert predictions_pdf[["area_id", "date"]].merge(
        rescored_pdf
    ).y_pred.tolist() == pytest.approx(predictions_pdf.y_pred.tolist())
    assert predictions_pdf.model_mae.mean() < predictions_pdf.baseline_mae.mean()
    for _, area_pdf in predictions_pdf.groupby("area_id"):
        assert area_pdf.model_mae.tolist() == pytest.approx(
            [mae(area_pdf)] * len(area_pdf)
        )


def test_pooled_network_beats_persistence_by_over_five_percent(
    warehouse, household_split
):
    predictions_pdf = training.train_pooled_network(
        warehouse, household_split
    ).toPandas()
    assert len(predictions_pdf) == filter_by_roles(household_split, TEST).count()
    assert mae(predictions_pdf) < 0.95 * mae(predictions_pdf, "consumption")

    history_pdf = warehouse.read("pooled_history").toPandas()
    val_pdf = filter_by_roles(household_split, VALIDATION).toPandas()
    errors = (
        predict_network_change(warehouse.read("pooled_models").first(), val_pdf)
        - val_pdf.y_delta
    )
    assert errors.abs().mean() == pytest.approx(history_pdf.val_mae.min())
    assert history_pdf.learning_rate.nunique() > 1


def test_retraining_appends_improved_model_and_preserves_previous_versions(
    spark, small_dir, warehouse, household_split
):
    models_df = read_input(spark, small_dir, "saved_models")
    val_pdf = (
        training.retrain_saved_model(warehouse, models_df, household_split)
        .where("role = 'validation'")
        .toPandas()
    )
    assert mae(val_pdf, "new_pred") < mae(val_pdf, "old_pred")
    *old_models, new_model = (
        warehouse.read("saved_models").orderBy("model_id").collect()
    )
    assert old_models == models_df.orderBy("model_id").collect()
    assert (new_model.model_id, new_model.scaler_mean) == (
        old_models[-1].model_id + 1,
        old_models[-1].scaler_mean,
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linear_model_matches_reference_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split_pdf = Study(spark, data_dir).household_split.toPandas()
    test_pdf = split_pdf[split_pdf.role == TEST]
    coefficients, test_mae = fit_reference_ridge(
        split_pdf[split_pdf.role.isin([FIT, VALIDATION])], test_pdf
    )
    terms_pdf = models.pooled_linear_model(spark, data_dir).toPandas().set_index("term")
    assert terms_pdf.coefficient[
        ["intercept", *MODEL_INPUTS]
    ].tolist() == pytest.approx(coefficients, abs=1e-9)
    assert terms_pdf.loc["intercept"].tolist()[1:] == pytest.approx(
        [test_mae, test_pdf.y_delta.abs().mean()]
    )


def test_backtest_matches_twelve_independent_fits(spark, small_dir, household_split):
    split_pdf = household_split.toPandas()
    month_starts = split_pdf.date.map(lambda day: day.replace(day=1))
    folds = models.rolling_backtest(spark, small_dir).collect()
    assert len(folds) == 12
    for fold in folds:
        train_pdf = split_pdf[month_starts < fold.month_start]
        test_pdf = split_pdf[month_starts == fold.month_start]
        expected = (
            len(train_pdf),
            len(test_pdf),
            fit_reference_ridge(train_pdf, test_pdf)[1],
            test_pdf.y_delta.abs().mean(),
        )
        assert fold[1:] == pytest.approx(expected, abs=1e-9)
