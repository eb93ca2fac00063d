"""Tests for warehouse loads and maintenance. All CSV data, including the invalid rows, is synthetic."""

import uuid
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demandcast.errors import IntegrityError
from demandcast.operators.features import household_features, build_model_features
from demandcast.operators.reports import city_average
from demandcast.period import Period
from demandcast.plans import loading
from demandcast.plans.csv_files import write_calendar_csv
from demandcast.plans.study import WAREHOUSE_SETTING, Study
from demandcast.plans.warehouse import MODEL_INPUT_VIEW, Warehouse
from demandcast.queries import consumption
from demandcast.schemas import DATE_KEY, WAREHOUSE_TABLE_SCHEMAS
from tests.comparison import assert_same_rows

METER_CSV_TEXT = f"""whatever,the,header says
a,2012-03-01,1.5
a,2012-03-01,2.5
a,2012-03-01,2.5
a,2012-03-01,
b,2012-03-01,
a,2012-03-02,-4
a,2012-03-04,6
a,2011-12-31,1
,2012-03-01,1
{"x" * 51},2012-03-01,1
c,,1
c,2012-03-01,NaN
c,2012-03-01,7,5
"""
WEATHER_CSV_TEXT = """date,a,b,c,d,e,f,g,h,i
2012-03-01,2,1,1,1,1,1,1,1,1
2012-03-02,,1,1,1,1,1,1,1,1
2012-03-03,5,1,1,1,1,1,1,1,1
2012-03-04,5,1,1,1,1,1,1,1,1
2012-03-05,cloudy,1,1,1,1,1,1,1,1
"""


def count_quarantine_reasons(warehouse, table_name, column="reason"):
    return Counter(
        row[column] for row in warehouse.read(f"quarantine/{table_name}").collect()
    )


@pytest.fixture
def study(spark, odd_dir):
    return Study(spark, odd_dir)


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "energy").write_text(METER_CSV_TEXT)
    (tmp_path / "weather").write_text(WEATHER_CSV_TEXT)
    input_files = loading.WarehouseInputFiles.in_folder(str(tmp_path))
    period = Period(date(2012, 3, 1), date(2012, 3, 5), withdrawn=(date(2012, 3, 4),))
    write_calendar_csv(
        spark, period, input_files.date_definitions, input_files.calendar
    )
    return input_files


def test_every_csv_row_is_loaded_or_quarantined(warehouse, files):
    rows = loading.load_meter_csv(warehouse, files.energy).collect()
    loaded = sorted((row.household_id, row.date.day, row.kwhr) for row in rows)
    assert loaded == [("a", 1, 2.5), ("a", 2, -4.0), ("a", 4, 6.0), ("b", 1, None)]
    single_row_reasons = (
        "outside_calendar",
        "missing_id",
        "long_id",
        "bad_date",
        "bad_number",
        "malformed_row",
    )
    assert count_quarantine_reasons(warehouse, "energy") == {
        "repeated_key": 3,
        **dict.fromkeys(single_row_reasons, 1),
    }


@pytest.mark.parametrize("extra_row", ["a,2012-03-01,1", "b,2012-03-01,one"])
def test_strict_load_fails_on_invalid_row_without_committing(
    warehouse, tmp_path, extra_row
):
    (tmp_path / "good.csv").write_text("id,date,kwhr\na,2012-03-01,1\n")
    (tmp_path / "bad.csv").write_text(f"id,date,kwhr\na,2012-03-01,1\n{extra_row}\n")
    loading.load_meter_csv(warehouse, str(tmp_path / "good.csv"), strict=True)
    with pytest.raises(IntegrityError):
        loading.load_meter_csv(warehouse, str(tmp_path / "bad.csv"), strict=True)
    assert [
        warehouse.table(name).version() for name in ("energy", "quarantine/energy")
    ] == [1, 1]


def test_rebuild_of_partial_warehouse_produces_same_tables(spark, tmp_path, files):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="rebuilt")
    table_names = [*WAREHOUSE_TABLE_SCHEMAS, "features_daily", MODEL_INPUT_VIEW]

    view_rows = loading.build_warehouse(warehouse, files).collect()
    assert sorted(
        (row.date.day, row.consumption, row.cloud_cover) for row in view_rows
    ) == [(1, 2.5, 2), (2, -4, 3.5)]
    assert count_quarantine_reasons(warehouse, "energy")["outside_calendar"] == 2
    assert count_quarantine_reasons(warehouse, "weather") == {"malformed_row": 1}
    snapshots = {name: spark.table(f"rebuilt.{name}").toArrow() for name in table_names}
    assert [table.num_rows for table in snapshots.values()] == [4, 4, 3, 3, 2, 1, 2]
    assert_same_rows(
        spark.sql(f"SELECT * FROM {MODEL_INPUT_VIEW}"), snapshots[MODEL_INPUT_VIEW]
    )

    warehouse.recreate()
    warehouse.publish("features_daily", spark.range(3))
    assert spark.table(f"rebuilt.{MODEL_INPUT_VIEW}").isEmpty()
    loading.build_warehouse(warehouse, files)
    for name in table_names:
        assert_same_rows(spark.table(f"rebuilt.{name}"), snapshots[name])


def test_failed_rebuild_preserves_existing_tables(warehouse, files, tmp_path):
    loading.build_warehouse(warehouse, files)
    (tmp_path / "huge.csv").write_text("id,date,kwhr\na,2012-03-01,5000\n")
    for energy_file in ("mistyped", "huge.csv"):
        with pytest.raises(PySparkException):
            loading.build_warehouse(
                warehouse, replace(files, energy=str(tmp_path / energy_file))
            )
    table_names = [
        *WAREHOUSE_TABLE_SCHEMAS,
        "features_daily",
        "quarantine/energy",
        "quarantine/weather",
    ]
    assert {warehouse.table(name).version() for name in table_names} == {1}
    assert warehouse.read("energy").count() == 3 and warehouse.is_current(
        "avg_consumption"
    )


def test_reports_use_stored_calendar(spark, warehouse, files):
    holidays_df = spark.createDataFrame(
        [(date(2012, 3, 1),)] * 2 + [(date(2020, 1, 1),), (None,)], "date date"
    )
    write_calendar_csv(
        spark,
        Period(date(2012, 3, 1), date(2012, 3, 2)),
        files.date_definitions,
        files.calendar,
        holidays_df,
    )
    loading.build_warehouse(warehouse, files)
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.folder)
    assert [
        row.is_holiday
        for row in consumption.consumption_extremes(session, "unused").collect()
    ] == [1, 0]
    warehouse.publish(
        "date_definitions",
        warehouse.read("date_definitions").withColumn("is_weekend", col("dow") - 3),
    )
    assert consumption.weekday_vs_weekend(session, "unused").collect() == [
        ("Weekday", 2.5, 1),
        ("Weekend", -4, 1),
    ]


def test_publish_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="occupied")
    spark.range(2).write.saveAsTable("occupied.ledger")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish("ledger", spark.range(5))
    assert spark.catalog.getTable("occupied.ledger").tableType == "MANAGED"


def test_rejected_readings_and_weather_are_quarantined_with_reasons(warehouse, study):
    loading.load_readings(warehouse, study.raw("energy"))
    loading.load_weather(warehouse, study.raw("weather"))
    loading.load_area_weather(warehouse, study.raw("area_weather"))
    assert set(count_quarantine_reasons(warehouse, "energy")) == {
        "bad_date",
        "missing_id",
        "long_id",
        "outside_calendar",
    }
    assert count_quarantine_reasons(warehouse, "weather") == {
        "null_key": 2,
        "conflict": 2,
    }
    assert (
        count_quarantine_reasons(warehouse, "area_weather").items()
        >= {"bad_date": 4, "conflict": 6}.items()
    )


def test_mean_overflow_leaves_daily_table_unchanged(warehouse, study):
    original_df = warehouse.publish("avg_consumption", study.city_series, DATE_KEY)
    with pytest.raises(PySparkException, match="the mean is not"):
        warehouse.publish(
            "avg_consumption",
            city_average(study.readings.withColumn("kwhr", lit(1e3))),
            DATE_KEY,
        )
    assert_same_rows(warehouse.read("avg_consumption"), original_df)


def test_backfill_is_resumable_and_idempotent(spark, warehouse, small_dir):
    study = Study(spark, small_dir)
    table = warehouse.table("energy")
    loading.backfill_readings(
        warehouse, study.raw("energy"), months_per_pass=7, stop_before="2013-01".__eq__
    )
    committed_partitions = table.folders()
    assert list(committed_partitions) == [f"2012-{month:02d}" for month in range(1, 13)]
    assert table.read().agg(F.max("date")).first()[0] == date(2012, 12, 31)

    run_by_month = loading.backfill_readings(
        Warehouse(spark, warehouse.folder), study.raw("energy")
    )
    assert Counter(run_by_month.values()) == {1: 12, 2: 14}
    assert table.folders().items() >= committed_partitions.items()
    assert_same_rows(table.read(), study.readings)

    state_before_rerun = table.version(), table.superseded_folders()
    assert loading.backfill_readings(warehouse, study.raw("energy")) == run_by_month
    assert (table.version(), table.superseded_folders()) == state_before_rerun

    warehouse.recreate()
    assert set(loading.backfill_readings(warehouse, study.raw("energy")).values()) == {
        1
    }
    assert_same_rows(table.read(), study.readings)
