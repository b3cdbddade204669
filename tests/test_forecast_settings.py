"""Settings of a forecast run, and what happens to championships that cannot be forecast."""

import pytest

from paddock.plans import forecast_jobs, jobs

NO_SERIES = -1


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def session(spark, folder):
    """A classified qualifying session of 2024: its championship and (season, round)."""
    results = spark.read.parquet(f"{folder}/session_results.parquet").where("season = 2024 and session_type = 'Q'")
    row = results.orderBy("series_id", "round").first()
    return row.series_id, (2024, row["round"])


@pytest.fixture(scope="module")
def series(session):
    return session[0]


def test_another_round_of_one_championship(spark, folder, session, scratch):
    series, target = session
    rows = forecast_jobs.qualifying_forecast_run(
        spark, folder, scratch, series_id=series, history=[2022, 2023], target=target, use_fp3=False,
        model_type="gbt", model_params={"n_estimators": 5, "max_depth": 2}, metrics=["mae"],
    ).collect()
    laps = jobs.target_scan(spark, folder, target, series)
    drivers = {r.driver for r in laps.where("driver is not null").select("driver").distinct().collect()}
    assert rows and {r.series_id for r in rows} == {series} and {r.driver for r in rows} <= drivers
    assert [r.order_no for r in sorted(rows, key=lambda r: r.predicted_position)] == list(range(1, len(rows) + 1))
    written = spark.read.option("header", True).csv(f"{scratch}/metrics").first()
    assert float(written.mae) >= 0 and written.spearman is None
    coverage = spark.read.parquet(f"{scratch}/session_coverage")
    assert {r.season for r in coverage.select("season").distinct().collect()} == {2022, 2023}


def test_one_championship_that_cannot_be_forecast_is_an_error(spark, folder, series):
    with pytest.raises(ValueError, match="no_history_round"):
        jobs.history_scan(spark, folder, series_id=NO_SERIES)
    with pytest.raises(ValueError, match="no_target"):
        jobs.target_scan(spark, folder, (2026, 1), series)
    with pytest.raises(ValueError, match="no_target"):
        forecast_jobs.qualifying_forecast_run(spark, folder, series_id=series, target=(2026, 1))


def test_scans_report_failed_championships(spark, folder, scratch):
    every = spark.read.parquet(f"{folder}/event_calendar.parquet").select("series_id").distinct().count()
    assert jobs.target_scan(spark, folder, (2026, 1), out_dir=scratch).count() == 0
    failed = spark.read.parquet(scratch).collect()
    assert len(failed) == every and {r.reason for r in failed} == {"no_target"}
