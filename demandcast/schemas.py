"""Column names, limits and declared schemas of the raw inputs and warehouse tables."""

from pyspark.sql.types import DecimalType

MAX_ID_LENGTH = 50
DATE_KEY = ("date",)
HOUSEHOLD_KEY = ("household_id",)
AREA_KEY = ("area_id",)
READING_KEY = ("household_id", "date")

# Daily weather station measurements, in file column order.
WEATHER_MEASURES = (
    "cloud_cover",
    "sunshine",
    "global_radiation",
    "max_temp",
    "mean_temp",
    "min_temp",
    "precipitation",
    "pressure",
    "snow_depth",
)
# Date dimension attributes, in file column order.
DAY_ATTRIBUTES = ("dow", "day", "month", "year", "doy", "is_weekend", "is_holiday")

# The city's mean must stay below 1000 kWh; household and area means can be much larger.
CITY_MEAN_TYPE = DecimalType(7, 4)
GROUP_MEAN_TYPE = DecimalType(14, 4)
MEAN_TEMPERATURE_TYPE = DecimalType(12, 2)

_MEASURE_FIELDS = ", ".join(f"{name} double" for name in WEATHER_MEASURES)

# A serialised network and its scaler. Weight matrices are flattened, with one row per layer input.
MODEL_FIELDS = (
    "feature_names array<string>, scaler_mean array<double>, scaler_scale array<double>, "
    "w1 array<double>, b1 array<double>, w2 array<double>, b2 array<double>, w3 array<double>, b3 double"
)

RAW_TABLE_SCHEMAS = {
    "energy": "household_id string, date date, kwhr double, received_at timestamp_ntz",
    "energy_text": "household_id string, date string, kwhr string",
    "energy_corrections": (
        "correction_id bigint, household_id string, date date, kwhr double, "
        "change_type string, issued_at timestamp_ntz, reason string"
    ),
    "households": "household_id string, area_id bigint",
    "forecast_log": (
        "household_id string, target_date date, forecaster string, predicted double, "
        "issued_at timestamp_ntz"
    ),
    "weather": f"date int, {_MEASURE_FIELDS}",
    "area_weather": f"area_id bigint, date int, {_MEASURE_FIELDS}",
    "calendar_changes": "date date, change_type string, reason string",
    "saved_models": f"model_id bigint, saved_at timestamp_ntz, {MODEL_FIELDS}",
}

# Corrupt record column: holds the raw line of a CSV row that does not match its schema, otherwise null.
MALFORMED_COLUMN = "malformed_line"
METER_CSV_SCHEMA = RAW_TABLE_SCHEMAS["energy_text"]
WEATHER_CSV_SCHEMA = f"date string, {_MEASURE_FIELDS}"

WAREHOUSE_TABLE_SCHEMAS = {
    "calendar": "date date",
    "date_definitions": "date date, "
    + ", ".join(f"{name} int" for name in DAY_ATTRIBUTES),
    "energy": "household_id string, date date, kwhr double",
    "weather": f"date date, {_MEASURE_FIELDS}",
    "avg_consumption": f"date date, consumption {CITY_MEAN_TYPE.simpleString()}",
}
