"""End-to-end tests for the forecast pipeline and CLI, starting from raw CSV files."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from demandcast import cli, queries
from demandcast.errors import ResumeError
from demandcast.period import Period
from demandcast.plans.end_to_end import ForecastPipeline
from demandcast.plans.warehouse import Warehouse
from demandcast.queries import sql
from demandcast.sources.csv import read_csv, write_csv
from demandcast.sources.inputs import read_input
from tests.comparison import assert_same_rows, run_sql

SUMMARY_SQL = """
WITH loaded AS (
    SELECT household_id, moment::DATE AS date, max(value) AS kwhr
    FROM (${parsed_meter_text}) WHERE within_bounds AND reason IS NULL GROUP BY 1, 2
), series AS (
    SELECT 0 AS series_key, *
    FROM (SELECT date, EXACT_MEAN(kwhr, 4) AS consumption FROM loaded GROUP BY date) JOIN (${weather_load}) USING (date)
), features AS (SELECT * FROM (${inputs_of_series}) WHERE COLUMNS(*) IS NOT NULL)
SELECT (SELECT count(*) FROM loaded) AS energy_rows, (SELECT count(*) FROM (${weather_load})) AS weather_rows,
       (SELECT count(*) FROM series) AS view_rows, count(*) AS feature_rows,
       count(*) FILTER (role IN ('fit', 'validation')) AS train_rows, count(*) FILTER (role = 'test') AS test_rows,
       avg(abs(y_delta)) FILTER (role = 'test') AS baseline_mae
FROM (${roles_of_features})
"""


@pytest.fixture(scope="module")
def raw_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("raw")
    write_csv(
        read_input(spark, odd_dir, "energy_text").withColumnRenamed("date", "Date"),
        f"{output_dir}/energy",
    )
    write_csv(read_input(spark, odd_dir, "weather"), f"{output_dir}/weather.csv")
    return str(output_dir)


def test_resumed_run_matches_uninterrupted_run(
    spark, odd_dir, raw_dir, tmp_path, monkeypatch
):
    cli.main(
        ["--save", f"{tmp_path}/summary", "forecast", raw_dir, f"{tmp_path}/unbroken"],
        spark,
    )
    baseline_df = spark.read.parquet(f"{tmp_path}/summary")
    assert_same_rows(
        baseline_df.drop("model_mae", "r2"),
        run_sql(sql.expand_macros(SUMMARY_SQL), odd_dir),
    )

    pending_failures = {"avg_consumption", "city_chart"}
    publish_calls = []

    def publish_or_fail(warehouse, name, *args, original_publish=Warehouse.publish):
        publish_calls.append(name)
        if name in pending_failures:
            pending_failures.remove(name)
            raise InterruptedError
        return original_publish(warehouse, name, *args)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)
    pipeline = ForecastPipeline(raw_dir, f"{tmp_path}/stopped")
    for _ in range(2):
        with pytest.raises(InterruptedError):
            pipeline.run(spark)
    assert_same_rows(pipeline.run(spark), baseline_df)
    assert (publish_calls.count("energy"), publish_calls.count("monthly_summary")) == (
        2,
        1,
    )
    assert not list(tmp_path.glob("stopped/csv/.*replaced*"))

    publish_calls.clear()
    assert_same_rows(pipeline.run(spark.newSession()), baseline_df)
    assert publish_calls == []
    with pytest.raises(ResumeError):
        replace(pipeline, period=Period(date(2012, 2, 1), date(2012, 4, 1))).run(spark)
    Path(raw_dir, "energy", "late.csv").write_text("household_id,Date,kwhr\n")
    with pytest.raises(ResumeError):
        pipeline.run(spark)


def test_pipeline_completes_and_quarantines_malformed_records(spark, raw_dir, tmp_path):
    days = Period(date(2012, 1, 1), date(2012, 5, 20)).dates()
    lines = [f"a,{day},{5 + day.weekday()}" for day in days] + [
        "short,2012-01-02",
        "b,2012-01-02,7,5",
        " ",
        "",
    ]
    (tmp_path / "energy.csv").write_bytes(
        ("id,Date,kwhr\n" + "\r\n".join(lines)).encode()
    )
    (tmp_path / "weather").symlink_to(f"{raw_dir}/weather.csv")
    summary = ForecastPipeline(str(tmp_path), f"{tmp_path}/out").run(spark).first()
    assert summary.energy_rows == len(days) + 1
    assert read_csv(spark, f"{tmp_path}/out/csv/energy_rejected").collect() == [
        ("b,2012-01-02,7,5", "overlong")
    ]


@pytest.mark.parametrize("name", ["stream_daily_average"])
def test_cli_query_respects_date_range(spark, odd_dir, tmp_path, name):
    command = f"--save {tmp_path}/days query {name} {odd_dir} --first 2011-12-30 --last 2012-01-02"
    cli.main(command.split(), spark.newSession())
    assert sorted(
        row.date.day for row in spark.read.parquet(f"{tmp_path}/days").collect()
    ) == [1, 2, 30, 31]


def test_cli_exits_with_error_message_on_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["show-table", str(tmp_path), "energy"], spark)
    assert capsys.readouterr().err == f"demandcast: no table at {tmp_path}/energy\n"
