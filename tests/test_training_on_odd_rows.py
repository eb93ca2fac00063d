"""Every training query on the made-up tables, with their constant, gappy and very short series."""

from functools import partial

import numpy as np
import pytest

from demandcast.operators.splits import FIT, TEST, VALIDATION, with_split_roles
from demandcast.plans.study import Study
from demandcast.plans.warehouse import Warehouse
from demandcast.queries import models
from demandcast.schemas import AREA_KEY
from demandcast.session import run_concurrently
from tests.by_hand import mae, predict_network_change

QUERIES = (
    models.train_and_evaluate,
    models.training_history,
    models.feature_importance,
    models.city_forecast_report,
    models.network_tuning,
    models.area_networks_train,
    models.area_networks_score,
    models.household_networks_train,
    models.pooled_network_train,
    models.saved_model_retrain,
)


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Each query's result, and the warehouse that it stored its models in."""
    folder = tmp_path_factory.mktemp("trained")
    stateless = (
        models.training_history,
        models.feature_importance,
        models.city_forecast_report,
    )

    def run(query):
        warehouse = Warehouse(spark, f"{folder}/{query.__name__}")
        output = () if query in stateless else (warehouse.folder,)
        return query(spark, odd_dir, *output).toPandas(), warehouse

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, *(partial(run, query) for query in QUERIES)),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def households(spark, odd_dir):
    return Study(spark, odd_dir).household_split.toPandas()


@pytest.fixture(scope="module")
def city(spark, odd_dir):
    return Study(spark, odd_dir).city_split.toPandas()


def assert_forecasts(result, features, record, predicted="y_pred"):
    """The result has exactly these feature rows, with the forecasts of a stored model or of persistence."""
    rows = result.merge(features)
    assert len(result) == len(rows) == len(features) > 0
    expected = rows.consumption + (
        predict_network_change(record, rows) if record else 0
    )
    assert np.isfinite(expected).all()
    assert rows[predicted].tolist() == pytest.approx(expected.tolist(), abs=1e-9)


def test_the_city_queries_describe_one_and_the_same_network(runs, city):
    result, warehouse = runs[models.train_and_evaluate]
    model = warehouse.read("city_models").first()
    assert_forecasts(result, city[city.role == TEST], model)

    validation = city[city.role == VALIDATION]
    val_mae = np.abs(
        predict_network_change(model, validation) - validation.y_delta
    ).mean()
    history, importance, chart, tuning = (runs[query][0] for query in QUERIES[1:5])
    assert history.val_mae.min() == pytest.approx(val_mae)
    assert [importance.model_mae[0], chart.mae[0]] == pytest.approx([mae(result)] * 2)
    assert tuning.query("hidden_1 == 64").val_mae.iloc[0] == pytest.approx(val_mae)


def test_households_get_a_network_from_32_fit_rows_on(runs, households):
    result, warehouse = runs[models.household_networks_train]
    stored = dict(
        warehouse.read("household_models").select("household_id", "model").collect()
    )
    assert set(result.method) == {"network", "persistence"}
    for name, own in households.groupby("household_id"):
        assert (stored[name] is not None) == ((own.role == FIT).sum() >= 32)
        assert_forecasts(
            result[result.household_id == name], own[own.role == TEST], stored[name]
        )
    assert stored["flat"].scaler_scale[0] == 1


@pytest.mark.parametrize(
    "query", [models.area_networks_train, models.area_networks_score]
)
def test_areas_are_forecast_by_their_own_networks(spark, odd_dir, runs, query):
    result, warehouse = runs[query]
    stored = dict(warehouse.read("area_models").select("area_id", "model").collect())
    features = with_split_roles(
        Study(spark, odd_dir).area_features, AREA_KEY
    ).toPandas()
    wanted = (
        features[features.role == TEST]
        if query is models.area_networks_train
        else features
    )
    assert set(result.area_id) == {1, 2}
    for area, own in wanted.groupby("area_id"):
        assert_forecasts(result[result.area_id == area], own, stored[area])


def test_the_pooled_network_forecasts_every_test_row(runs, households):
    result, warehouse = runs[models.pooled_network_train]
    assert_forecasts(
        result,
        households[households.role == TEST],
        warehouse.read("pooled_models").first(),
    )


def test_retraining_sets_both_versions_side_by_side(runs, households):
    result, warehouse = runs[models.saved_model_retrain]
    *_, old, new = warehouse.read("saved_models").orderBy("model_id").collect()
    held_out = households[households.role.isin([VALIDATION, TEST])]
    assert_forecasts(result, held_out, old, "old_pred")
    assert_forecasts(result, held_out, new, "new_pred")
    validation = result[result.role == VALIDATION]
    assert new.feature_names == old.feature_names and mae(validation, "new_pred") < mae(
        validation, "old_pred"
    )
