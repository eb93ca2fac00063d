"""Training jobs that persist forecasting models and their evaluation results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import lit

from demandcast.errors import ModelError
from demandcast.functions import metrics
from demandcast.ml.forecaster import Forecaster, load_latest_model, save_model
from demandcast.ml.importance import top_features, permutation_importance
from demandcast.ml.linear import TERMS_SCHEMA, fit_linear
from demandcast.ml.pooled import POOLED_SETTINGS, train_pooled
from demandcast.ml.schedule import HISTORY_SCHEMA, TrainingSettings
from demandcast.ml.series import held_out_forecasts, train_per_series
from demandcast.operators.cleaning import coerce_types, quoted
from demandcast.operators.evaluation import accuracy, chart_rows
from demandcast.operators.features import MODEL_INPUTS
from demandcast.operators.splits import (
    FIT,
    TEST,
    VALIDATION,
    filter_by_roles,
    with_split_roles,
)
from demandcast.plans.warehouse import Warehouse
from demandcast.schemas import DATE_KEY, READING_KEY
from demandcast.session import materialize, run_concurrently, create_small_dataframe
from demandcast.sources.tables import Table

TUNING_LAYERS = ((32, 16), (64, 32), (128, 64))
TUNING_LEARNING_RATES = (0.001, 0.003, 0.01)


@dataclass(frozen=True)
class CityNetwork:
    model: Forecaster
    history: DataFrame


def fit_city_network(
    split: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> CityNetwork:
    """Train a network on a single daily series, keeping the weights from the best epoch."""
    results = (
        train_per_series(split, candidates=[settings])
        .select("model", "history")
        .collect()
    )
    [result] = _require_models(results)
    history = create_small_dataframe(
        split.sparkSession, (epoch.asDict() for epoch in result.history), HISTORY_SCHEMA
    )
    return CityNetwork(
        Forecaster.from_record(result.model, inputs=split.columns), history
    )


def train_and_evaluate(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train on all features in `features_daily` and score the test set with the saved model.

    Publishes `city_models`, `city_history`, `city_chart`, `city_importance` and
    `city_predictions`. Returns `city_predictions`.
    """
    split = _build_daily_split(warehouse.read("features_daily"))
    trained = fit_city_network(split, settings)
    model = save_model(warehouse.table("city_models"), trained.model)

    test_df = filter_by_roles(split, TEST)
    predictions = materialize(
        model.score(test_df).select("date", "consumption", "y_next", "y_pred")
    )
    test_metrics = accuracy(predictions).drop("n_test").first().asDict()
    importances = permutation_importance(model, test_df, DATE_KEY, settings.seed)
    warehouse.publish_all(
        city_history=trained.history,
        city_importance=top_features(importances, inputs=model.scaler.names),
        city_chart=chart_rows(predictions),
        city_predictions=predictions.withColumns(
            {name: lit(value).cast("double") for name, value in test_metrics.items()}
        ),
    )
    return warehouse.read("city_predictions")


def train_feature_sets(
    warehouse: Warehouse,
    feature_sets: Mapping[str, DataFrame],
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train one network per feature set concurrently and return their test set forecasts.

    Each network is saved to `<name>_models` and reloaded from there for scoring.
    """

    def train_and_score(name: str, features: DataFrame) -> DataFrame:
        split = _build_daily_split(features)
        model = save_model(
            warehouse.table(f"{name}_models"), fit_city_network(split, settings).model
        )
        inputs_col = lit(list(model.scaler.names)).alias("inputs")
        predictions = model.score(filter_by_roles(split, TEST))
        return predictions.select(
            lit(name).alias("feature_set"),
            "date",
            inputs_col,
            "consumption",
            "y_next",
            "y_pred",
        )

    forecasts = run_concurrently(
        warehouse.spark,
        *(partial(train_and_score, *entry) for entry in feature_sets.items()),
    )
    feature_set_window = Window.partitionBy("feature_set")
    metric_cols = {
        "baseline_mae": metrics.baseline_mae().over(feature_set_window),
        "model_mae": metrics.mae().over(feature_set_window),
    }
    return (
        reduce(DataFrame.union, forecasts).withColumns(metric_cols).drop("consumption")
    )


def tune_city_network(
    warehouse: Warehouse,
    split: DataFrame,
    layer_sizes: Sequence[tuple[int, int]] = TUNING_LAYERS,
    learning_rates: Sequence[float] = TUNING_LEARNING_RATES,
    base_settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Grid search layer sizes and learning rates in parallel, and save the best model by validation MAE.

    Ties go to smaller layers, then to the lower learning rate. Only the best model is evaluated on the test set.
    """
    split = materialize(split)
    grid = [
        replace(base_settings, hidden=hidden, start_rate=rate)
        for hidden, rate in product(sorted(layer_sizes), sorted(learning_rates))
    ]
    results_df = train_per_series(split, candidates=grid).select(
        "candidate", "model", "epochs", "val_mae"
    )
    results = _require_models(results_df.collect())
    best = min(results, key=lambda result: (result.val_mae, result.candidate))
    model = save_model(
        warehouse.table("city_models"),
        Forecaster.from_record(best.model, inputs=split.columns),
    )

    [baseline_val_mae] = (
        filter_by_roles(split, VALIDATION).agg(metrics.baseline_mae()).first()
    )
    [test_mae] = model.score(filter_by_roles(split, TEST)).agg(metrics.mae()).first()
    records = (
        {
            "hidden_1": grid[result.candidate].hidden[0],
            "hidden_2": grid[result.candidate].hidden[1],
            "start_rate": grid[result.candidate].start_rate,
            "epochs": result.epochs,
            "val_mae": result.val_mae,
            "baseline_val_mae": baseline_val_mae,
            "is_best": int(result is best),
            "test_mae": test_mae if result is best else None,
        }
        for result in sorted(results, key=lambda result: result.candidate)
    )
    schema = (
        "hidden_1 int, hidden_2 int, start_rate double, epochs int, val_mae double, "
        "baseline_val_mae double, is_best int, test_mae double"
    )
    return create_small_dataframe(warehouse.spark, records, schema)


def train_per_series_models(
    warehouse: Warehouse,
    table_prefix: str,
    split: DataFrame,
    keys: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
    min_fit_rows: int = 32,
    regroup: bool = True,
) -> DataFrame:
    """Train one network per key and return the test set forecasts with per-key error metrics.

    Publishes the models and their training histories to `<table_prefix>_models`, and the metrics
    to `<table_prefix>_scores`. `regroup` is passed through to `train_per_series`.
    """
    results_df = warehouse.publish(
        f"{table_prefix}_models",
        train_per_series(split, keys, [settings], min_fit_rows, regroup),
    )
    forecasts = held_out_forecasts(results_df, [*keys, "epochs"])
    warehouse.publish(
        f"{table_prefix}_scores", accuracy(forecasts, [*keys, "method", "epochs"])
    )
    series_window = Window.partitionBy(*keys)
    metric_cols = {
        "baseline_mae": metrics.baseline_mae().over(series_window),
        "model_mae": metrics.mae().over(series_window),
    }
    return forecasts.drop("epochs").withColumns(metric_cols)


def train_pooled_network(
    warehouse: Warehouse,
    split: DataFrame | Table,
    settings: TrainingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Train one network on all households and score the test set with the saved model.

    An interrupted run resumes when restarted against the same warehouse.
    """
    split_table = write_partitioned_split(warehouse, split)
    trained = train_pooled(
        split_table.read([FIT, VALIDATION]),
        f"{warehouse.folder}/pooled_progress",
        settings,
    )
    warehouse.publish(
        "pooled_history",
        create_small_dataframe(
            warehouse.spark, trained.schedule.history(), HISTORY_SCHEMA
        ),
    )
    model = save_model(warehouse.table("pooled_models"), trained.model)
    return model.score(split_table.read([TEST])).select(
        *READING_KEY, "consumption", "y_next", "y_pred"
    )


def retrain_saved_model(
    warehouse: Warehouse,
    saved_models: DataFrame,
    split: DataFrame | Table,
    settings: TrainingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Warm-start training from the latest saved model and return both the old and new predictions.

    The warehouse's `saved_models` table is initialised from the given models and gains one new version.
    """
    old_model = load_latest_model(saved_models)
    split_table = write_partitioned_split(warehouse, split)
    trained = train_pooled(
        split_table.read([FIT, VALIDATION]),
        f"{warehouse.folder}/retrain_progress",
        settings,
        start=old_model,
    )
    warehouse.publish(
        "retrain_history",
        create_small_dataframe(
            warehouse.spark, trained.schedule.history(), HISTORY_SCHEMA
        ),
    )

    new_model = save_model(
        warehouse.table("saved_models"), trained.model, predecessors=saved_models
    )
    return split_table.read([VALIDATION, TEST]).select(
        *READING_KEY,
        "role",
        "y_next",
        old_model.prediction().alias("old_pred"),
        new_model.prediction().alias("new_pred"),
    )


def train_linear_model(warehouse: Warehouse, split: DataFrame) -> DataFrame:
    """Fit and publish `linear_model`, and return its coefficients with the test and baseline MAE."""
    split_table = write_partitioned_split(
        warehouse, split.select("date", "role", "y_next", *MODEL_INPUTS)
    )
    model = fit_linear(split_table.read([FIT, VALIDATION]))
    terms, test_metrics = create_small_dataframe(warehouse.spark, [], TERMS_SCHEMA), (
        None,
        None,
    )
    if model:
        terms = warehouse.publish(
            "linear_model",
            create_small_dataframe(warehouse.spark, model.terms(), TERMS_SCHEMA),
        )
        test_metrics = (
            model.score(split_table.read([TEST]))
            .agg(metrics.mae(), metrics.baseline_mae())
            .first()
        )
    test_mae, baseline_mae = (lit(value).cast("double") for value in test_metrics)
    return terms.select(
        "term",
        "coefficient",
        test_mae.alias("test_mae"),
        baseline_mae.alias("baseline_mae"),
    )


def write_partitioned_split(warehouse: Warehouse, split: DataFrame | Table) -> Table:
    """Write the split once to a columnar table partitioned by role, so later steps can prune partitions.

    Pass the returned table as `split` to reuse it across training runs.
    """
    if isinstance(split, Table):
        return split
    warehouse.publish("training_rows", filter_by_roles(split, FIT, VALIDATION, TEST))
    return warehouse.table("training_rows")


def _build_daily_split(features: DataFrame) -> DataFrame:
    """Cast daily features to numeric types, drop rows with missing values and assign split roles."""
    return materialize(
        with_split_roles(
            coerce_types(features).dropna(subset=list(map(quoted, features.columns)))
        )
    )


def _require_models(results: list[Row]) -> list[Row]:
    if not results or results[0].model is None:
        raise ModelError("there are no fit rows to train on")
    return results
