"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from demandcast import queries
from demandcast.operators.calendar import date_spine
from demandcast.period import Period
from demandcast.plans.study import WAREHOUSE_SETTING, Study
from demandcast.session import broadcast_if_small
from demandcast.sources.tables import Table

# Partitioning keys that identify shuffles of the large table.
READINGS = "date, household_id"
BY_HOUSEHOLD = "household_id"
FORBIDDEN_PLAN_PATTERN = (
    "SinglePartition|SortMergeJoin|NestedLoop|Cartesian|BatchEvalPython"
)


@pytest.fixture(autouse=True)
def nothing_counts_as_small(spark):
    """Disable automatic broadcast joins to simulate large inputs. Explicit broadcast hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def find_household_shuffles(plan):
    return [
        keys
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)[::-1]
        if "household_id" in keys
    ]


def test_readings_are_partially_aggregated_before_shuffle_with_date_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(Study(spark, small_dir).readings)
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "Window" not in plan and "GreaterThanOrEqual(date,2012-01-01)" in plan


def test_city_window_runs_after_daily_aggregation(spark, small_dir, plan_of):
    plan = plan_of(Study(spark, small_dir).city_split)
    assert plan.count("SinglePartition") == 1
    assert plan.index("SinglePartition") < plan.index("HashAggregate(keys=[date]")


def test_broadcast_falls_back_to_shuffle_join_above_size_limit(
    spark, small_dir, plan_of
):
    readings_df = Study(spark, small_dir).readings
    long_period = Period(date(2000, 1, 1), date(2999, 12, 31))
    dates_df = date_spine(spark, long_period)
    assert "Broadcast" not in plan_of(
        readings_df.join(long_period.lookup(dates_df), "date")
    )
    assert "Broadcast" not in plan_of(
        readings_df.join(broadcast_if_small(dates_df, max_rows=1000), "date")
    )
    assert "Broadcast" in plan_of(
        readings_df.join(
            broadcast_if_small(dates_df.limit(1000), max_rows=1000), "date"
        )
    )


def test_single_month_read_prunes_other_partitions(spark, small_dir, warehouse):
    warehouse.publish("energy", Study(spark, small_dir).readings)
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.folder)
    files = Study(
        session, small_dir, Period(date(2013, 5, 3), date(2013, 5, 9))
    ).readings.inputFiles()
    assert {file.split("/")[-2] for file in files} == {"part=2013-05"}


def test_writing_wide_feature_rows_adds_no_shuffle(
    spark, small_dir, warehouse, plan_of, monkeypatch
):
    monkeypatch.setattr(Table, "_write", lambda table, rows, check: plan_of(rows))
    features_df = Study(spark, small_dir).household_features
    write_plan = warehouse.table("household_features").stage(features_df)
    assert write_plan.count("hashpartitioning") == plan_of(features_df).count(
        "hashpartitioning"
    )
