"""Forecasts made before qualifying is driven.

Every row describes a driver at a race weekend by what is known once practice is
over: the practice gaps, the driver's and the team's results of earlier rounds,
and nothing of the qualifying session itself, which only gives the label. So a
model trained on these rows forecasts a session that has not been run yet.

Statistics are taken as of each round in one pass over the rounds in order, by
running sums; no round is joined with its past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.models import grouped
from paddock.models.boosting import check_model_type, params_frame
from paddock.models.metrics import KNOWN_METRICS, metric_table
from paddock.plans.features import DEFAULT_TEAM_FALLBACK, GAPS, RunFeatures, SessionFacts, strength_by_target
from paddock.plans.forecast import DEFAULT_METRICS, DEFAULT_MODEL_PARAMS, DEFAULT_MODEL_TYPE, ROW_KEY, ordered
from paddock.plans.runs import DEFAULT_HISTORY, DEFAULT_TARGET, season_runs
from paddock.plans.scans import report_failures
from paddock.session import checkpointed, scratch_path
from paddock.sources.schemas import PRACTICE_SESSIONS, WEEKEND_KEYS
from paddock.sources.sinks import write_by_group
from paddock.sources.tables import TimingTables

KNOWN_BEFORE = ["driver_avg_qual_pos", "constructor_strength", *GAPS]
_EARLIER = (Window.unboundedPreceding, -1)


def practice_drivers(facts: SessionFacts) -> DataFrame:
    """Drivers with a practice lap at each weekend, with the team of their first one."""
    rows = facts.driver_sessions.where(F.col("session_type").isin(PRACTICE_SESSIONS) & F.col("driver").isNotNull())
    return rows.groupBy(*WEEKEND_KEYS, "driver").agg(F.min_by("constructor", "session_type").alias("constructor"))


def with_driver_form(rows: DataFrame, classified: DataFrame) -> DataFrame:
    """Add qual_position and driver_avg_qual_pos, the driver's mean position in earlier rounds.

    A driver without earlier results gets the mean of the other drivers' means
    as they stood then. That mean moves only when a driver is classified, so it
    is the running sum of those moves over the rounds, rounded to drop the
    errors that such a sum gathers.
    """
    own = classified.select(*WEEKEND_KEYS, "driver", "qual_position")
    by_driver = Window.partitionBy("series_id", "driver").orderBy("season", "round")
    before = F.avg("qual_position").over(by_driver.rowsBetween(*_EARLIER))
    through = F.avg("qual_position").over(by_driver.rowsBetween(Window.unboundedPreceding, 0))
    formed = rows.withColumn("_asked", F.lit(True)).join(own, [*WEEKEND_KEYS, "driver"], "full").withColumn("_own", before)

    moves = own.select(*WEEKEND_KEYS, (through - F.coalesce(before, F.lit(0.0))).alias("_move"), before.isNull().alias("_new"))
    moves = moves.groupBy(*WEEKEND_KEYS).agg(F.sum("_move").alias("_move"), F.count_if("_new").alias("_new"))
    by_round = Window.partitionBy("series_id").orderBy("season", "round").rowsBetween(*_EARLIER)
    others = rows.select(*WEEKEND_KEYS).distinct().join(moves, WEEKEND_KEYS, "full").select(
        *WEEKEND_KEYS, F.round(F.try_divide(F.sum("_move").over(by_round), F.sum("_new").over(by_round)), 12).alias("_others"))
    return formed.where("_asked").join(others, WEEKEND_KEYS).withColumn(
        "driver_avg_qual_pos", F.coalesce("_own", "_others")).drop("_asked", "_own", "_others")


def weekend_features(tables: TimingTables) -> DataFrame:
    """Features of every driver and weekend before qualifying, with the later position as label.

    Reserve drivers are included. Team strength uses the seasons before, and is
    looked up by the exact team name; an unknown team gets the season's
    fallback.
    """
    facts = SessionFacts(tables)
    rows = practice_drivers(facts).join(facts.practice_gaps, [*WEEKEND_KEYS, "driver"])
    rows = with_driver_form(rows, facts.classified)
    strength = strength_by_target(RunFeatures(facts, season_runs(tables.calendar))).withColumnRenamed("target_season", "season")
    known = strength.where("team_name is not null").select("series_id", "season", F.col("team_name").alias("constructor"), "strength")
    fallback = strength.where("team_name is null").select("series_id", "season", F.col("strength").alias("_fallback"))
    rows = rows.join(known, ["series_id", "season", "constructor"], "left").join(fallback, ["series_id", "season"], "left")
    return rows.withColumn("constructor_strength", F.coalesce("strength", "_fallback", F.lit(DEFAULT_TEAM_FALLBACK))).select(
        *WEEKEND_KEYS, "driver", "constructor", *KNOWN_BEFORE, "qual_position")


def pre_qualifying_features(spark: SparkSession, folder: str) -> DataFrame:
    """What is known of every driver before each qualifying session of a folder, and the later position."""
    return weekend_features(TimingTables.load(spark, folder))


def pre_qualifying_forecast(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    series_id: int | None = None,
    target_season: int = DEFAULT_TARGET[0],
    target_round: int | None = None,
    history=DEFAULT_HISTORY,
    use_fp1: bool = True,
    use_fp2: bool = True,
    use_fp3: bool = True,
    model_type: str = DEFAULT_MODEL_TYPE,
    model_params: dict | None = None,
    metrics=DEFAULT_METRICS,
) -> DataFrame:
    """Forecast the qualifying order of every weekend of a season, or of one round, before qualifying is driven.

    Each championship gets one model, trained on its history seasons. The
    predictions and metrics are written as CSV under ``out_dir``, one folder for
    each championship, and championships that cannot be forecast as a table
    ``failures``; where ``series_id`` names a single one, that is an error. A
    practice session that is switched off is a missing feature.
    """
    check_model_type(model_type)
    out = out_dir or scratch_path(spark, "pre-qualifying-forecast")
    rows = pre_qualifying_features(spark, folder)
    if series_id is not None:
        rows = rows.where(F.col("series_id") == series_id)
    switched_off = {gap: F.lit(None).cast("double") for gap, used in zip(GAPS, (use_fp1, use_fp2, use_fp3)) if not used}
    rows = rows.withColumns(switched_off).transform(checkpointed)

    asked = spark.createDataFrame([(series_id,)], "series_id long") if series_id is not None else TimingTables.load(
        spark, folder).calendar.select("series_id").distinct()
    seen = rows.groupBy("series_id").agg(
        F.max((F.col("season") == target_season) & (F.lit(target_round is None) | (F.col("round") == F.lit(target_round)))).alias("target"),
        F.max(F.col("season").isin(sorted(set(history))) & F.col("qual_position").isNotNull()).alias("train"))
    reason = F.when(~F.coalesce("target", F.lit(False)), "no_target").when(~F.coalesce("train", F.lit(False)), "no_training_rows")
    failed = asked.join(seen, "series_id", "left").select("series_id", reason.alias("reason")).where("reason is not null")
    report_failures(failed, f"{out}/failures", series_id)

    rows = rows.withColumn("run_id", F.col("series_id"))
    train = rows.where(F.col("season").isin(sorted(set(history))) & F.col("qual_position").isNotNull())
    target = rows.where(F.col("season") == target_season)
    if target_round is not None:
        target = target.where(F.col("round") == target_round)
    params = params_frame(train, model_type, DEFAULT_MODEL_PARAMS if model_params is None else model_params)
    model = grouped.fit(train, params, KNOWN_BEFORE, "qual_position", ROW_KEY)
    scored = model.predict(target.join(model.base.select("run_id"), "run_id", "left_semi"))
    scored = ordered(scored, WEEKEND_KEYS).withColumnRenamed("qual_position", "actual_position").transform(checkpointed)

    columns = [*ROW_KEY, "predicted_position", "order_no", "actual_position"]
    write_by_group(scored.select(columns), f"{out}/predictions", "series_id", ["season", "round", "order_no"])
    unwanted = {m: F.lit(None).cast("double") for m in KNOWN_METRICS if m not in metrics}
    write_by_group(metric_table(scored, WEEKEND_KEYS).withColumns(unwanted), f"{out}/metrics", "series_id", ["season", "round"])
    return scored.select(columns)
