"""Jobs agree with their DuckDB reference SQL on the sf0.01 tables and on the odd-rows copy."""

import math

import duckdb
import pytest

from paddock.plans import analysis_jobs, forecast_jobs, jobs, prequalifying
from paddock.plans.analysis_sql import QUERIES as ANALYSES
from paddock.plans.reference_sql import QUERIES as BASIC

QUERIES = BASIC | ANALYSES

JOBS = {
    "best_lap": jobs.best_lap, "session_drivers": jobs.session_drivers, "first_team": jobs.first_team,
    "session_fastest_lap": jobs.session_fastest_lap, "practice_gap": jobs.practice_gap,
    "lap_seconds": jobs.lap_seconds, "classified_results": jobs.classified_results,
    "position_label": jobs.position_label_job, "schedule_scan": jobs.schedule_scan,
    "history_scan": jobs.history_scan, "prior_season_results": jobs.prior_season_results,
    "constructor_season_mean": jobs.constructor_season_mean, "constructor_strength": jobs.constructor_strength,
    "global_constructor_mean": jobs.global_constructor_mean, "training_rows": jobs.training_rows,
    "driver_avg_position": jobs.driver_avg_position, "global_driver_mean": jobs.global_driver_mean,
    "known_team_filter": jobs.known_team_filter, "classified_drivers": jobs.classified_drivers,
    "label_join": jobs.label_join, "target_features": jobs.target_features, "mae": forecast_jobs.mae,
    "pole_sitters_by_team": jobs.pole_sitters_by_team, "average_rank": jobs.average_rank,
    "results_current_classification": jobs.results_current_classification,
    "calendar_current_version": jobs.calendar_current_version, "driver_season_form": jobs.driver_season_form,
    "team_identity": analysis_jobs.team_identity, "pre_qualifying_features": prequalifying.pre_qualifying_features,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["event_calendar", "lap_timing", "session_results", "forecast_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(QUERIES[name]).fetchall()
    expected_cols = [d[0] for d in con.description]
    df = JOBS[name](spark, folder)
    assert df.columns == expected_cols
    assert _rows(tuple(r) for r in df.collect()) == _rows(expected)
