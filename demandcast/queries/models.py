"""Queries that train and score city, per-area, per-household and pooled forecasting models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.ml.importance import top_features, permutation_importance
from demandcast.ml.linear import backtest
from demandcast.ml.series import score_per_series
from demandcast.operators.evaluation import chart_rows
from demandcast.operators.features import build_model_features, rows_to_forecast
from demandcast.operators.splits import (
    TEST,
    VALIDATION,
    filter_by_roles,
    with_split_roles,
)
from demandcast.plans import forecasting, training
from demandcast.plans.study import Study, create_workspace
from demandcast.plans.warehouse import Warehouse
from demandcast.queries import feature_tables
from demandcast.schemas import (
    AREA_KEY,
    DATE_KEY,
    HOUSEHOLD_KEY,
    READING_KEY,
    WEATHER_MEASURES,
)
from demandcast.session import materialize, run_concurrently

BACKTEST_MONTHS = 12


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the city network, test it against the persistence baseline and compute feature importance."""
    warehouse = Warehouse(spark, output_dir)
    feature_tables.model_features(spark, data_dir, warehouse.folder)
    return training.train_and_evaluate(warehouse)


def city_next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the city's next-day consumption with its saved network, training one first if none exists."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    daily_input = materialize(study.city_input)
    if not warehouse.table("city_models").exists():
        warehouse.publish("features_daily", build_model_features(daily_input), DATE_KEY)
        training.train_and_evaluate(warehouse)
    return forecasting.forecast_city(warehouse, daily_input)


def feature_sets_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a feature ablation for the city network: standard features, without weather, and with day flags."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    standard_df = materialize(build_model_features(study.city_input))
    day_flags_df = standard_df.join(
        study.calendar.select("date", "is_weekend", "is_holiday"), "date"
    )
    feature_sets = {
        "standard": standard_df,
        "no_weather": standard_df.drop(*WEATHER_MEASURES),
        "day_flags": day_flags_df,
    }
    return training.train_feature_sets(warehouse, feature_sets)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city network's per-epoch training history, including learning rate decay and early stopping."""
    return training.fit_city_network(Study(spark, data_dir).city_split).history


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the city network's top ten features by permutation importance on the test set."""
    split = materialize(Study(spark, data_dir).city_split)
    model = training.fit_city_network(split).model
    return top_features(
        permutation_importance(model, filter_by_roles(split, TEST), DATE_KEY)
    )


def city_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and the city network's predictions for the latest 200 test days, with their MAE."""
    split = materialize(Study(spark, data_dir).city_split)
    return chart_rows(
        training.fit_city_network(split).model.score(filter_by_roles(split, TEST))
    )


def network_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search layer sizes and learning rates for the city network, and save the best model."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    scores = training.tune_city_network(warehouse, study.city_split)
    return scores.withColumn("start_rate", col("start_rate").cast("decimal(4,3)"))


def area_networks_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a network for each area with enough history, and score its test set."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    split = with_split_roles(study.area_features, AREA_KEY)
    forecasts = training.train_per_series_models(warehouse, "area", split, AREA_KEY)
    return forecasts.filter(col("method") == "network").drop("method")


def area_networks_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each area's feature rows with its saved network, training the networks first if none exist."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    features = materialize(study.area_features)
    if not warehouse.table("area_models").exists():
        training.train_per_series_models(
            warehouse, "area", with_split_roles(features, AREA_KEY), AREA_KEY
        )
    return score_per_series(features, warehouse.read("area_models"), AREA_KEY)


def household_networks_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a network per household, falling back to the persistence baseline if history is too short."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    forecasts = training.train_per_series_models(
        warehouse, "household", study.household_split, HOUSEHOLD_KEY, regroup=False
    )
    return forecasts.select(*READING_KEY, "method", "consumption", "y_next", "y_pred")


def household_networks_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each household's history and next day with its saved network, training the networks first if none exist."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    features = rows_to_forecast(study.household_readings, study.weather)
    if not warehouse.table("household_models").exists():
        training.train_per_series_models(
            warehouse, "household", study.household_split, HOUSEHOLD_KEY, regroup=False
        )
    return forecasting.score_households(warehouse, features)


def pooled_network_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one network on all households and score the test set. Interrupted runs can be resumed."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    return training.train_pooled_network(warehouse, study.household_split)


def saved_model_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start training on all households from the latest saved network, and save a new model version."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    return training.retrain_saved_model(
        warehouse, study.raw("saved_models"), study.household_split
    )


def model_promotion_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with the best of the pretrained, pooled and retrained networks, training the last two if missing."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    pretrained_models = study.raw("saved_models")
    features = materialize(rows_to_forecast(study.readings, study.weather))
    split = with_split_roles(features.dropna(subset="y_next"), HOUSEHOLD_KEY)
    training_jobs = {
        "pooled_models": partial(training.train_pooled_network, warehouse),
        "saved_models": partial(
            training.retrain_saved_model, warehouse, pretrained_models
        ),
    }
    if pending_jobs := [
        job for name, job in training_jobs.items() if not warehouse.table(name).exists()
    ]:
        split_table = training.write_partitioned_split(warehouse, split)
        run_concurrently(spark, *(partial(job, split_table) for job in pending_jobs))
        split = split_table.read([VALIDATION, TEST])
    return forecasting.promote_and_forecast(
        warehouse, pretrained_models, split, features.filter(col("y_next").isNull())
    )


def pooled_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model of the next-day change across all households, as an interpretable benchmark."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    return training.train_linear_model(warehouse, study.household_split)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model before each of the last twelve months, and score it on that month."""
    study = Study(spark, data_dir)
    month_starts = [
        month.first.replace(day=1) for month in study.period.months().values()
    ]
    return backtest(
        materialize(study.household_features), month_starts[-BACKTEST_MONTHS:]
    )
