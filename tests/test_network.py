"""Tests for the neural network computations that run in Spark tasks and for model serialization."""

import math
import tracemalloc

import numpy as np
import pytest

from demandcast.errors import ModelError
from demandcast.ml.forecaster import Forecaster, load_latest_model
from demandcast.ml.network import NetworkTrainer, Network, backpropagate
from demandcast.ml.schedule import Schedule, TrainingSettings
from demandcast.schemas import RAW_TABLE_SCHEMAS
from tests.odd_tables import make_model_row

MODEL_COLUMNS = [
    field.split()[0] for field in RAW_TABLE_SCHEMAS["saved_models"].split(", ")
]


@pytest.fixture
def problem():
    rng = np.random.default_rng(0)
    network = Network((3, 5, 4, 1), rng.normal(size=49))
    return network, rng.normal(size=(9, 3)), rng.normal(size=9)


def compute_gradient(network, inputs, targets):
    gradients = Network(network.sizes, np.empty_like(network.weights))
    backpropagate(network.layers(), inputs, targets, gradients.layers())
    return gradients.weights


def run_schedule(val_maes, **options):
    schedule = Schedule(TrainingSettings(), **options)
    for val_mae in val_maes:
        schedule.record(0, 0, 0, val_mae)
        if schedule.finished:
            break
    return schedule


def test_gradient_equals_finite_differences(problem):
    network, inputs, targets = problem

    def loss(perturbation):
        return np.mean(
            (
                Network(network.sizes, network.weights + perturbation).predict(inputs)
                - targets
            )
            ** 2
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert compute_gradient(network, inputs, targets) == pytest.approx(
        expected, abs=1e-6
    )


def test_epoch_applies_adam_updates_in_batch_order(problem):
    network, inputs, targets = problem
    weights = network.weights.copy()
    first_moment = 0
    second_moment = 0
    for step, start in enumerate(range(0, 9, 4), start=1):
        gradient = compute_gradient(
            Network(network.sizes, weights),
            inputs[start : start + 4],
            targets[start : start + 4],
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.01
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-7)
        )
    original_weights = network.weights.copy()
    assert NetworkTrainer.start(network).after_epoch(
        inputs, targets, 4, 0.01
    ).network.weights == pytest.approx(weights)
    assert (network.weights == original_weights).all()


def test_plateau_halves_learning_rate_every_seven_epochs_and_stops_after_fifteen():
    history = run_schedule([1.0] * 99).history()
    assert [epoch["learning_rate"] for epoch in history] == [0.001] * 8 + [
        0.0005
    ] * 7 + [0.00025]
    assert [epoch["is_best"] for epoch in history] == [1] + [0] * 15


def test_small_improvements_delay_early_stopping_but_not_learning_rate_decay():
    schedule = run_schedule(1 - 1e-7 * epoch for epoch in range(999))
    assert (len(schedule.epochs), schedule.best_epoch, schedule.rate) == (
        200,
        200,
        1e-5,
    )


def test_initial_weights_remain_best_unless_outperformed():
    schedule = run_schedule([0.9 - epoch / 100 for epoch in range(30)], mae_to_beat=0.5)
    assert (len(schedule.epochs), schedule.best_epoch) == (15, 0)


@pytest.mark.parametrize(
    ("field", "damage"),
    [
        ("w1", lambda values: values[1:]),
        ("b2", lambda values: [*values, 0.0]),
        ("w2", lambda values: [None, *values[1:]]),
        ("scaler_mean", lambda values: [math.inf, *values[1:]]),
        ("scaler_scale", lambda values: None),
        ("b3", lambda value: math.nan),
        ("feature_names", lambda names: ["y_next", *names[1:]]),
        ("feature_names", lambda names: [None, *names[1:]]),
        ("feature_names", lambda names: names[1:]),
    ],
)
def test_corrupt_model_is_rejected(field, damage):
    record = dict(zip(MODEL_COLUMNS, make_model_row(1, 1), strict=True))
    Forecaster.from_record(record, (64, 32))
    with pytest.raises(ModelError):
        Forecaster.from_record(record | {field: damage(record[field])}, (64, 32))


def test_missing_model_raises_error(spark):
    with pytest.raises(ModelError, match="no saved model"):
        load_latest_model(spark.createDataFrame([], RAW_TABLE_SCHEMAS["saved_models"]))


def test_large_batch_prediction_has_low_memory_overhead():
    network = Network.initial(23, (64, 32), 1)
    inputs = np.random.default_rng(0).normal(size=(50_001, 23))
    tracemalloc.start()
    predictions = network.predict(inputs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    (w1, b1), (w2, b2), (w3, b3) = network.layers()
    expected = np.maximum(np.maximum(inputs @ w1 + b1, 0) @ w2 + b2, 0) @ w3 + b3
    np.testing.assert_allclose(predictions, expected[:, 0], atol=1e-12)
    assert peak_bytes < inputs.nbytes / 3
