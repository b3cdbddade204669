"""Analyses on small made-up tables and against direct calculations."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.models.effects import factor_effects
from paddock.models.places import place_chances, place_distribution
from paddock.operators.teams import team_keys
from paddock.plans import analysis_jobs, prequalifying, tuning_jobs
from paddock.sources.tables import TimingTables


def test_effects_equal_a_matrix_solve(spark):
    rng = np.random.default_rng(5)
    rows = [(g, f"d{rng.integers(6)}", None if rng.random() < 0.1 else f"c{rng.integers(3)}", int(rng.integers(4)), int(rng.integers(2, 20)), int(rng.integers(5)))
            for g in (1, 2) for _ in range(60)]
    table = spark.createDataFrame(rows, "series long, driver string, team string, season int, y int, age int")
    found = factor_effects(table, ["series"], {"driver": ["driver"], "car": ["team", "season"]}, "y", ("age",)).collect()
    assert sum(r.n for r in found) == len(rows)
    for series in (1, 2):
        own = [r for r in rows if r[0] == series]
        levels = sorted({("d", r[1]) for r in own} | {("c", r[2], r[3]) for r in own}, key=str)
        design = np.array([[level in (("d", r[1]), ("c", r[2], r[3])) for level in levels] + [r[5]] for r in own], float)
        design[:, -1] -= design[:, -1].mean()
        y = np.array([r[4] for r in own], float)
        exact = dict(zip(levels, np.linalg.solve(design.T @ design + np.eye(len(levels) + 1), design.T @ (y - y.mean()))))
        for r in (r for r in found if r.series == series):
            assert r["mean"] == pytest.approx(y.mean())
            assert (r.driver_effect, r.car_effect) == pytest.approx((exact["d", r.driver], exact["c", r.team, r.season]), abs=1e-9)


def test_driver_and_car_levels_balance_their_residuals(spark, data_root):
    """Each effect equals the sum of what is left unexplained over its own rows."""
    from paddock.plans.jobs import load_context

    folder = f"{data_root}/sf0.01"
    rows = load_context(spark, folder, history=range(2018, 2027)).training_rows.select("series_id", "season", "driver", "constructor", "qual_position")
    levels = analysis_jobs.driver_car_effects(spark, folder)
    means = rows.groupBy("series_id").agg(F.avg("qual_position").alias("m"))
    joined = rows.join(levels, ["series_id", "season", "driver", "constructor"]).join(means, "series_id")
    joined = joined.withColumn("left", F.expr("qual_position - driver_level - car_level + m"))
    for keys, level in ((["driver"], "driver_level"), (["constructor", "season"], "car_level")):
        sums = joined.groupBy("series_id", *keys).agg(F.sum("left").alias("left"), F.first(F.expr(f"{level} - m")).alias("effect"))
        assert sums.where("abs(left - effect) > 1e-6").count() == 0 < sums.count()
    assert joined.count() == rows.count()


def enumerated(predictions, errors):
    """Chances of each place by trying every combination of errors; equal outcomes share their places."""
    n = len(predictions)
    chances, combinations = np.zeros((n, n)), list(itertools.product(errors, repeat=n))
    for combination in combinations:
        outcomes = [p + e for p, e in zip(predictions, combination)]
        for i, own in enumerate(outcomes):
            below, equal = sum(o < own for o in outcomes), sum(o == own for o in outcomes)
            chances[i, below : below + equal] += 1 / equal / len(combinations)
    return chances


@pytest.mark.parametrize("predictions", [[1.0], [1.0, 1.0], [1.0, 2.0, 2.0, 4.0], [3.5, 1.0, 2.0, 3.0]])
def test_places_equal_full_enumeration(predictions):
    errors = [-2.0, -1.0, 0.0, 0.0, 1.0, 2.5]
    found = place_distribution(np.array(predictions), np.array(errors))
    assert found == pytest.approx(enumerated(predictions, errors), abs=1e-12)


def test_place_chances_add_up(spark):
    drivers = [(s, f"D{i:02d}", float(i) if i else None) for s in (1, 2, 3) for i in range(14)]
    scored = spark.createDataFrame(drivers, "series_id long, driver string, predicted_position double")
    errors = spark.createDataFrame([(s, e / 2) for s in (1, 3) for e in range(-9, 12)] + [(1, None), (4, 1.0)], "series_id long, error double")
    rows = place_chances(scored, errors, ["series_id"]).groupBy("series_id").agg(
        F.count("*"), F.sum("p_pole"), F.sum("p_top10"), F.sum("expected_place")).collect()
    assert sorted(map(tuple, rows)) == [(s, 13, pytest.approx(1), pytest.approx(10), pytest.approx(91)) for s in (1, 3)]


def test_renamed_teams_share_a_key(spark):
    names = ["Halden Racing", "HALDEN RACING ", "Acme  Halden racing", "Big Acme Halden Racing", "Racing Halden", "XHalden Racing", " ", "É GP", "Oil É gp"]
    table = spark.createDataFrame([(1, n) for n in names] + [(2, "Acme Halden Racing")], "series_id long, name string")
    found = {(r.series_id, r.name): r.team_key for r in team_keys(table, ["series_id"]).collect()}
    keys = ["halden racing"] * 4 + ["racing halden", "xhalden racing", "", "é gp", "é gp"]
    assert found == {**{(1, n): k for n, k in zip(names, keys)}, (2, "Acme Halden Racing"): "acme halden racing"}


def test_forecasts_ignore_the_weekend_they_predict(spark, data_root, scratch):
    """Qualifying rows of a weekend and later ones may change without moving its features, but for the label."""
    tables = TimingTables.load(spark, f"{data_root}/sf0.01")
    last = tables.laps.where("session_type = 'Q' and season = 2024").groupBy("series_id").agg(F.max("round").alias("last"))
    late = "season > 2024 or season = 2024 and round >= last"
    kept = lambda df, also: df.join(last, "series_id", "left").where(f"not coalesce(({late}) and {also}, false)").drop("last")
    cut = TimingTables(tables.calendar, kept(tables.laps, "session_type in ('Q', 'SQ')"), kept(tables.results, "true"))
    rows = lambda t: {str(r) for r in prequalifying.weekend_features(t).where("season <= 2024").join(last, "series_id").where(
        f"season < 2024 or round <= last").drop("qual_position", "last").select(
        "*", *[F.round(c, 6).alias(f"_{c}") for c in prequalifying.KNOWN_BEFORE]).drop(*prequalifying.KNOWN_BEFORE).collect()}
    whole = rows(tables)
    assert len(whole) > 100 and rows(cut) == whole


def test_forecast_before_qualifying(spark, data_root, scratch):
    folder, few = f"{data_root}/sf0.01", {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3}
    rows = prequalifying.pre_qualifying_forecast(spark, folder, scratch, model_params=few).collect()
    weekends = {}
    for r in rows:
        weekends.setdefault((r.series_id, r.round), []).append((r.predicted_position, r.driver, r.order_no))
    assert all([n for *_, n in sorted(own)] == list(range(1, len(own) + 1)) for own in weekends.values())
    assert len({r.predicted_position for r in rows}) > 5
    written = spark.read.option("header", True).csv(f"{scratch}/predictions")
    assert written.count() == len(rows) and spark.read.parquet(f"{scratch}/failures").count() == 0
    with pytest.raises(ValueError, match="Unknown model type"):
        prequalifying.pre_qualifying_forecast(spark, folder, model_type="other")
    with pytest.raises(ValueError, match="no_target"):
        prequalifying.pre_qualifying_forecast(spark, folder, series_id=rows[0].series_id, target_season=2026)


def test_settings_are_chosen_without_the_test_season(spark, data_root):
    rows = tuning_jobs.forecast_settings_search(spark, f"{data_root}/sf0.001", history_lengths=(1, 3), depths=(2,)).collect()
    by_series = {}
    for r in rows:
        by_series.setdefault(r.series_id, []).append(r)
    for own in by_series.values():
        chosen, = (r for r in own if r.chosen)
        assert chosen.mean_mae <= min(r.mean_mae for r in own) + 1e-9
        assert all(r.test_mae is None for r in own if not r.chosen)


def test_failures_name_the_first_reason(spark, data_root, tmp_path):
    """A copy of the tables with made-up requests, a championship without a target and one that stands in the results alone."""
    source, folder = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("event_calendar", "lap_timing"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        other = table.withColumn("series_id", F.lit(5).cast("long"))
        if name == "lap_timing":
            other = other.where("season < 2025").withColumn("lap_id", -F.col("lap_id") - 1)
        table.unionByName(other).write.parquet(f"{folder}/{name}.parquet")
    results = spark.read.parquet(f"{source}/session_results.parquet")
    results.unionByName(results.limit(1).withColumn("series_id", F.lit(6).cast("long"))).write.parquet(f"{folder}/session_results.parquet")
    request = spark.read.parquet(f"{source}/forecast_requests.parquet").limit(1)
    made = [request.withColumn("request_id", F.lit(1).cast("long")).withColumn("model_type", F.lit("other")),
            request.withColumn("request_id", F.lit(2).cast("long")).withColumn("model_type", F.lit("gbt")).withColumn("history_seasons", F.array().cast("array<int>"))]
    made[0].unionByName(made[1]).unionByName(made[1]).write.parquet(f"{folder}/forecast_requests.parquet")
    found = {(r.request_id or r.series_id, r.reason) for r in tuning_jobs.forecast_failures(spark, folder).collect()}
    assert found == {(5, "no_target"), (6, "no_target"), (1, "unknown_model_type"), (2, "no_history")}
