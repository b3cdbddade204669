"""Forecast runs: the settings of one or many forecasts, as DataFrames.

A *run* is one model context: a championship, a target season, a set of
history seasons and practice switches.  Runs are rows, not Python loops, so
one Spark job builds features and trains models for every championship, every
request or every backtest season at once.

``runs``     run_id, series_id, target_season, use_fp1, use_fp2, use_fp3
``history``  run_id, season (distinct: history seasons form a set)
``targets``  run_id, series_id, season, round (sessions scored by the run's model)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HISTORY = (2022, 2023, 2024)
DEFAULT_TARGET = (2025, 1)


@dataclass(frozen=True)
class ForecastRuns:
    runs: DataFrame
    history: DataFrame
    targets: DataFrame


def per_series_runs(
    calendar: DataFrame,
    history: tuple[int, ...] | list[int] = DEFAULT_HISTORY,
    target: tuple[int, int] = DEFAULT_TARGET,
    use_fp1: bool = True,
    use_fp2: bool = True,
    use_fp3: bool = True,
) -> ForecastRuns:
    """One run per championship of the calendar, all with the same settings.

    The run id is the series id.  ``history`` is used as a set.
    """
    season, rnd = target
    runs = calendar.select("series_id").distinct().select(
        F.col("series_id").alias("run_id"),
        "series_id",
        F.lit(season).cast("int").alias("target_season"),
        F.lit(bool(use_fp1)).alias("use_fp1"),
        F.lit(bool(use_fp2)).alias("use_fp2"),
        F.lit(bool(use_fp3)).alias("use_fp3"),
    )
    seasons = sorted(set(int(s) for s in history))
    hist = runs.select("run_id", F.explode(F.array(*[F.lit(s).cast("int") for s in seasons] or [F.lit(None).cast("int")])).alias("season")).where(F.col("season").isNotNull())
    targets = runs.select("run_id", "series_id", F.lit(season).cast("int").alias("season"), F.lit(rnd).cast("int").alias("round"))
    return ForecastRuns(runs=runs, history=hist, targets=targets)


def request_runs(requests: DataFrame) -> ForecastRuns:
    """One run per distinct request; null switches mean off, history is a set."""
    reqs = requests.dropDuplicates(["request_id"])
    runs = reqs.select(
        F.col("request_id").alias("run_id"),
        "series_id",
        "target_season",
        F.coalesce("use_fp1", F.lit(False)).alias("use_fp1"),
        F.coalesce("use_fp2", F.lit(False)).alias("use_fp2"),
        F.coalesce("use_fp3", F.lit(False)).alias("use_fp3"),
    )
    hist = reqs.select(F.col("request_id").alias("run_id"), F.explode("history_seasons").alias("season")).where(
        F.col("season").isNotNull()
    ).distinct()
    targets = reqs.select(
        F.col("request_id").alias("run_id"), "series_id",
        F.col("target_season").alias("season"), F.col("target_round").alias("round"),
    )
    return ForecastRuns(runs=runs, history=hist, targets=targets)


def backtest_runs(calendar: DataFrame, first_season: int, last_season: int, lookback: int = 3) -> ForecastRuns:
    """One run per (championship, target season), trained on the ``lookback`` seasons before.

    Every calendar round of the target season is a target of that run, so all
    rounds of a season share one model.  The run id packs series and season.
    """
    seasons = list(range(first_season, last_season + 1))
    series = calendar.select("series_id").distinct()
    runs = series.select(
        "series_id", F.explode(F.array(*[F.lit(s).cast("int") for s in seasons])).alias("target_season")
    ).select(
        (F.col("series_id") * F.lit(10000) + F.col("target_season")).alias("run_id"),
        "series_id", "target_season",
        F.lit(True).alias("use_fp1"), F.lit(True).alias("use_fp2"), F.lit(True).alias("use_fp3"),
    )
    hist = runs.select(
        "run_id", F.explode(F.sequence(F.col("target_season") - lookback, F.col("target_season") - 1)).alias("season")
    )
    rounds = calendar.select(
        F.col("series_id").alias("_series"), F.col("season").alias("_season"), F.col("round").alias("_round")
    ).distinct()
    targets = runs.join(
        rounds, (F.col("series_id") == F.col("_series")) & (F.col("target_season") == F.col("_season"))
    ).select("run_id", "series_id", F.col("_season").alias("season"), F.col("_round").alias("round"))
    return ForecastRuns(runs=runs, history=hist, targets=targets)


def season_runs(calendar: DataFrame, first_target: int = 2019, last_target: int = 2026, first_season: int = 2018) -> ForecastRuns:
    """One run per (championship, target season) whose history is every season from ``first_season`` on, without targets."""
    runs = calendar.select("series_id").distinct().select(
        "series_id", F.explode(F.sequence(F.lit(first_target), F.lit(last_target))).alias("target_season")
    ).select(
        (F.col("series_id") * F.lit(10000) + F.col("target_season")).alias("run_id"), "series_id", "target_season",
        F.lit(True).alias("use_fp1"), F.lit(True).alias("use_fp2"), F.lit(True).alias("use_fp3"),
    )
    hist = runs.select("run_id", F.explode(F.sequence(F.lit(first_season), F.col("target_season") - 1)).alias("season"))
    targets = runs.select(
        "run_id", "series_id", F.col("target_season").alias("season"), F.lit(None).cast("int").alias("round")
    ).where(F.lit(False))
    return ForecastRuns(runs=runs, history=hist, targets=targets)


def settings_runs(calendar: DataFrame, settings: DataFrame, season: int) -> ForecastRuns:
    """One run per row of ``settings``, scoring every round of a season with a model of the seasons before.

    ``settings`` holds run_id, series_id, history_length and use_practice, which
    switches all three practice sessions.
    """
    practice = [F.col("use_practice").alias(f"use_fp{i}") for i in (1, 2, 3)]
    runs = settings.select("run_id", "series_id", F.lit(season).cast("int").alias("target_season"), *practice)
    hist = settings.select("run_id", F.explode(F.sequence(season - F.col("history_length"), F.lit(season - 1))).alias("season"))
    rounds = calendar.where(F.col("season") == season).select("series_id", "season", "round").distinct()
    return ForecastRuns(runs=runs, history=hist, targets=settings.select("run_id", "series_id").join(rounds, "series_id"))
