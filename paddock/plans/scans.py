"""Scans of the history and target sessions, and the coverage report.

A history round is *admitted* when it is listed in the calendar for one of
the history seasons and its qualifying session has at least one current lap
and one current result row.  Missing sessions are graded, not fatal: a season
without a calendar adds nothing, a round without qualifying is skipped with
its practice, an absent practice session only leaves its gap missing.  A run
with no admitted round, or whose target session has no lap, fails alone and is
reported; the other runs go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.features import RunFeatures
from paddock.sources.schemas import PRACTICE_SESSIONS, WEEKEND_KEYS


def schedule_scan(calendar: DataFrame, seasons) -> DataFrame:
    """Distinct scheduled (series, season, round) of the requested seasons, all versions.

    The season filter is a literal IN list, so it reaches the Parquet scan and,
    for a season-partitioned calendar, prunes partitions.
    """
    wanted = sorted(set(int(s) for s in seasons))
    return calendar.where(F.col("season").isin(wanted)).select(*WEEKEND_KEYS).distinct()


def history_failures(rf: RunFeatures) -> DataFrame:
    """Runs with no admitted history round, with the reason."""
    return rf.runs.runs.select("run_id", "series_id").join(rf.admitted, "run_id", "left_anti").select(
        "run_id", "series_id", F.lit("no_history_round").alias("reason")
    )


def target_laps(rf: RunFeatures) -> DataFrame:
    """Current Q laps of each run's target sessions; target practice is never read."""
    q = rf.facts.laps.where(F.col("session_type") == "Q")
    return rf.runs.targets.join(q, WEEKEND_KEYS)


def target_failures(rf: RunFeatures) -> DataFrame:
    """Target sessions without any current Q lap, reported as failed."""
    present = rf.facts.laps.where(F.col("session_type") == "Q").select(*WEEKEND_KEYS).distinct()
    return rf.runs.targets.join(present, WEEKEND_KEYS, "left_anti").select(
        "run_id", "series_id", "season", "round", F.lit("no_target").alias("reason")
    )


def report_failures(failures: DataFrame, path: str, series_id: int | None = None) -> None:
    """Write the runs that cannot go on as a table; a run of a single championship then raises ValueError."""
    failures.write.mode("overwrite").parquet(path)
    if series_id is not None and (failed := failures.sparkSession.read.parquet(path).first()):
        raise ValueError(f"championship {series_id} cannot be forecast: {failed.reason}")


def practice_laps(rf: RunFeatures) -> DataFrame:
    """Current laps of switched-on practice sessions of admitted rounds, reserves included."""
    switches = rf.runs.runs.select(
        "run_id",
        F.filter(
            F.array(
                F.when(F.col("use_fp1"), F.lit("FP1")),
                F.when(F.col("use_fp2"), F.lit("FP2")),
                F.when(F.col("use_fp3"), F.lit("FP3")),
            ),
            lambda x: x.isNotNull(),
        ).alias("_on"),
    )
    wanted = rf.admitted.join(switches, "run_id").select(
        "run_id", *WEEKEND_KEYS, F.explode("_on").alias("session_type")
    )
    laps = rf.facts.laps.where(F.col("session_type").isin(PRACTICE_SESSIONS))
    return laps.join(wanted, [*WEEKEND_KEYS, "session_type"])


def session_coverage(rf: RunFeatures) -> DataFrame:
    """Status of every history season, round and session of each run.

    ``no_schedule`` for a history season without calendar rows; otherwise one
    row per session of each listed round: Q is ``loaded`` or ``missing``; a
    practice row is ``round_skipped`` when Q is missing, else ``disabled``,
    ``loaded`` or ``missing``.
    """
    runs = rf.runs.runs
    seasons = runs.select("run_id", "series_id").join(rf.runs.history, "run_id")
    listed_seasons = rf.scheduled.select("run_id", "season").distinct()
    no_schedule = seasons.join(listed_seasons, ["run_id", "season"], "left_anti").select(
        "run_id", "series_id", "season",
        F.lit(None).cast("int").alias("round"), F.lit(None).cast("string").alias("session_type"),
        F.lit("no_schedule").alias("status"),
    )
    admitted = rf.admitted.select("run_id", *WEEKEND_KEYS, F.lit(True).alias("_q_ok"))
    present = rf.facts.practice_sessions.withColumn("_present", F.lit(True))
    rows = (
        rf.scheduled.join(runs.select("run_id", "use_fp1", "use_fp2", "use_fp3"), "run_id")
        .join(admitted, ["run_id", *WEEKEND_KEYS], "left")
        .select("*", F.explode(F.array(*[F.lit(s) for s in ["Q", *PRACTICE_SESSIONS]])).alias("session_type"))
        .join(present, [*WEEKEND_KEYS, "session_type"], "left")
    )
    q_ok = F.coalesce("_q_ok", F.lit(False))
    switch = (
        F.when(F.col("session_type") == "FP1", F.col("use_fp1"))
        .when(F.col("session_type") == "FP2", F.col("use_fp2"))
        .otherwise(F.col("use_fp3"))
    )
    status = (
        F.when(F.col("session_type") == "Q", F.when(q_ok, "loaded").otherwise("missing"))
        .when(~q_ok, "round_skipped")
        .when(~F.coalesce(switch, F.lit(False)), "disabled")
        .when(F.coalesce("_present", F.lit(False)), "loaded")
        .otherwise("missing")
    )
    listed = rows.select("run_id", "series_id", "season", "round", "session_type", status.alias("status"))
    return listed.unionByName(no_schedule)


def session_union(rf: RunFeatures) -> DataFrame:
    """Current laps of all admitted history sessions plus each target Q session.

    A target round that is also a history round is not added twice.
    """
    switched_practice = practice_laps(rf).select("run_id", "lap_id")
    history_q = rf.admitted.join(
        rf.facts.laps.where(F.col("session_type") == "Q"), WEEKEND_KEYS
    ).select("run_id", "lap_id")
    target_q = target_laps(rf).select("run_id", "lap_id")
    wanted = switched_practice.unionByName(history_q).unionByName(target_q).distinct()
    return wanted.join(rf.facts.laps, "lap_id")
