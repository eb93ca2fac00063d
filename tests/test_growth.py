"""Tests that the household jobs' memory use, shuffles and output files scale in proportion to input size."""

import re
from datetime import date, datetime, timedelta

import pytest

from demandcast import session
from demandcast.errors import IntegrityError
from demandcast.operators.integrity import make_table_validator
from demandcast.operators.readings import readings_by_household
from demandcast.period import STUDY_PERIOD
from demandcast.plans.study import Study
from demandcast.queries import feature_tables, models
from demandcast.schemas import HOUSEHOLD_KEY, RAW_TABLE_SCHEMAS, READING_KEY
from demandcast.sources.tables import Table


@pytest.fixture
def tasks(spark, odd_dir, monkeypatch):
    """Lower ROWS_PER_TASK so the raw readings need two waves of tasks, and return the task count."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        session,
        "ROWS_PER_TASK",
        Study(spark, odd_dir).raw("energy").count() // num_tasks + 1,
    )
    return num_tasks


@pytest.fixture
def household_tasks(capsys):
    """Return a helper that lists the partition count of each shuffle whose first key is household_id."""

    def get_partition_counts(df):
        df.explain()
        return [
            int(n)
            for n in re.findall(
                r"hashpartitioning\(household_id#.*?, (\d+)\)", capsys.readouterr().out
            )
        ]

    return get_partition_counts


@pytest.fixture
def steps_before_features(capsys):
    """Return a helper that executes a DataFrame and lists household sorts and shuffles upstream of its rolling statistics."""

    def get_upstream_operators(df):
        df.collect()
        df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        upstream_plan = final_plan.partition("avg(consumption")[2]
        return re.findall(r"\b(Sort|Exchange) .*household_id", upstream_plan)[::-1]

    return get_upstream_operators


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to each table, in write order."""
    dfs_by_table, original_write = {}, Table._write

    def spy_write(table, df, check=None):
        dfs_by_table.setdefault(table.path.rpartition("/")[2], []).append(df)
        return original_write(table, df, check)

    monkeypatch.setattr(Table, "_write", spy_write)
    return dfs_by_table


def test_household_training_reuses_feature_partitioning(
    spark, odd_dir, tasks, household_tasks, written
):
    models.household_networks_train(spark, odd_dir)
    assert household_tasks(written["household_models"][0]) == [tasks]


def test_household_scoring_copartitions_models_and_features(
    spark, odd_dir, tasks, household_tasks, written
):
    models.household_networks_score(spark, odd_dir)
    assert household_tasks(written["household_network_predictions"][0]) == [
        tasks,
        tasks,
    ]


def test_skewed_keys_are_deduplicated_before_shuffle_with_same_rules(
    spark, monkeypatch
):
    day1, day2, day3 = (date(2012, 1, day) for day in (1, 2, 3))
    earlier_ts = datetime(2012, 2, 1)
    later_ts = datetime(2012, 2, 2)
    readings = [
        (day1, 9.0, earlier_ts),
        (day1, 1.0, later_ts),
        (day1, 2.0, later_ts),
        (day1, 8.0, None),
        (None, 1.0, later_ts),
    ]
    readings += [
        (day2, 3.0, earlier_ts),
        (day2, float("nan"), later_ts),
        (day3, None, None),
        (day3, 4.0, None),
    ]
    rows = [
        (household_id, *row)
        for household_id, copies in (("quiet", 1), ("factory", 20), (None, 20))
        for row in readings * copies
    ]
    shuffle_input_counts = []

    def spy_spread(df, keys, max_rows):
        shuffle_input_counts.extend(df.groupBy(*HOUSEHOLD_KEY).count().collect())
        return session.spread(df, keys, max_rows)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr("demandcast.operators.readings.spread", spy_spread)
    result_df = readings_by_household(
        spark.createDataFrame(rows, RAW_TABLE_SCHEMAS["energy"]), STUDY_PERIOD
    )
    expected_readings = [(day1, 2.0), (day2, None), (day3, 4.0)]
    assert sorted(result_df.collect()) == [
        (household_id, *row)
        for household_id in ("factory", "quiet")
        for row in expected_readings
    ]
    assert dict(shuffle_input_counts) == {"factory": 3, "quiet": 8}


def test_linear_model_writes_only_required_columns_from_bounded_partitions(
    spark, odd_dir, tasks, household_tasks, written
):
    models.pooled_linear_model(spark, odd_dir)
    [training_df] = written["training_rows"]
    assert household_tasks(training_df) == [tasks]
    assert not {"household_id", "row_index", "y_delta"} & set(training_df.columns)


def test_household_features_are_written_from_bounded_partitions(
    spark, odd_dir, tasks, household_tasks, written
):
    feature_tables.household_features(spark, odd_dir)
    assert household_tasks(written["household_features"][0]) == [tasks]


@pytest.mark.parametrize("repeated", [-65, -1, 0, 31, 63, 64])
def test_validator_detects_single_duplicate_key(spark, repeated):
    keys = [
        ("a", date(1970, 1, 1) + timedelta(days=n)) for n in (*range(-70, 70), repeated)
    ]
    with pytest.raises(IntegrityError, match="repeated key: 1,"):
        make_table_validator(READING_KEY)(
            spark.createDataFrame(keys, "household_id string, date date")
        )


def test_training_matrix_is_sorted_by_date_within_partitions(spark, small_dir):
    matrix_df = feature_tables.household_training_matrix(spark, small_dir)
    rows_by_partition = (
        matrix_df.selectExpr("spark_partition_id() AS task", "household_id", "date")
        .toPandas()
        .groupby("task")
    )
    assert rows_by_partition.household_id.nunique().max() > 1
    assert rows_by_partition.date.is_monotonic_increasing.all()
