"""Queries that build feature tables and preprocess them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandcast.ml.scaling import Scaler, fit_scalers
from demandcast.operators import features
from demandcast.operators.evaluation import input_correlations
from demandcast.operators.splits import FIT, TEST, VALIDATION, filter_by_roles
from demandcast.plans.study import Study, create_workspace
from demandcast.plans.warehouse import register_model_input_view
from demandcast.schemas import AREA_KEY, DATE_KEY, HOUSEHOLD_KEY, READING_KEY
from demandcast.session import materialize


def model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `features_daily` with the city's target and its history, weather and seasonal features."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    view = register_model_input_view(study.city_input)
    return warehouse.publish(
        "features_daily", features.build_model_features(view), DATE_KEY
    )


def warehouse_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `features_daily` with the warehouse variant, which has decimal values and day flags."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    features_df = features.build_warehouse_features(study.city_input)
    return warehouse.publish("features_daily", features_df, DATE_KEY)


def household_model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join household readings with weather and calendar columns on date, and publish the result."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    input_df = features.build_model_input(
        study.household_series, study.weather, study.calendar, HOUSEHOLD_KEY
    )
    return warehouse.publish("household_model_input", input_df)


def household_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the household-level feature table."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    features_df = features.household_features(study.household_readings, study.weather)
    return warehouse.publish(
        "household_features", features_df, READING_KEY, study.source
    )


def household_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's target, lags and rolling statistics by calendar day, not by row."""
    return features.with_day_history(
        Study(spark, data_dir).household_series, HOUSEHOLD_KEY
    )


def area_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the area-level feature table, built from each area's mean consumption and weather."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    return warehouse.publish(
        "area_features", study.area_features, (*AREA_KEY, *DATE_KEY)
    )


def dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the city's feature rows chronologically into warm-up, fit, validation and test sets."""
    return Study(spark, data_dir).city_split.select(
        "date", "row_index", "role", "y_delta"
    )


def household_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each household's feature rows chronologically into warm-up, fit, validation and test sets."""
    return Study(spark, data_dir).household_split.select(
        *READING_KEY, "row_index", "role"
    )


def household_scalers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish a standard scaler per household, using only its training rows."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    train_df = filter_by_roles(study.household_split, FIT, VALIDATION)
    return warehouse.publish("household_scalers", fit_scalers(train_df, HOUSEHOLD_KEY))


def household_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all households' features with one published scaler, fitted on training rows only."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    # Over half of the features depend only on the date, so sorting by date makes files compress far better.
    split = materialize(
        filter_by_roles(
            study.household_split, FIT, VALIDATION, TEST
        ).sortWithinPartitions("date")
    )
    scaler_df = warehouse.publish(
        "pooled_scaler", fit_scalers(filter_by_roles(split, FIT, VALIDATION))
    )
    scaler = Scaler.from_table(scaler_df)
    vector = scaler.vector() if scaler else lit(None).cast("array<double>")
    matrix = split.select(
        *READING_KEY, "role", vector.alias("features"), "y_next", "y_delta"
    )
    return matrix.filter(lit(scaler is not None))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with next-day consumption and its change, across all households."""
    return input_correlations(
        filter_by_roles(Study(spark, data_dir).household_split, FIT, VALIDATION)
    )
