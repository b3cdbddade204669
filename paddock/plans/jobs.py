"""Ready-to-run jobs over a data folder.

Each function takes a session and a folder holding the timing tables
(``event_calendar``, ``lap_timing``, ``session_results`` and, where used,
``forecast_requests`` as Parquet) and returns a lazy DataFrame.  Defaults follow
the usual single-forecast setting: history seasons 2022-2024, target season 2025
round 1, all practice switches on, one forecast run per championship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import (
    micros_to_seconds,
    position_label,
    recency_weight,
    truncated_position,
    years_ago,
)
from paddock.operators import laps as lap_ops
from paddock.operators import results as result_ops
from paddock.operators.current import current_calendar, current_results, spread
from paddock.operators.ranking import spearman as spearman_by, with_average_rank
from paddock.plans import scans
from paddock.plans.features import FEATURES, GAPS, RunFeatures, SessionFacts, strength_by_target
from paddock.plans.runs import DEFAULT_HISTORY, DEFAULT_TARGET, per_series_runs, season_runs
from paddock.session import scratch_path
from paddock.sources.schemas import SESSION_KEYS, WEEKEND_KEYS
from paddock.sources.tables import TimingTables


def load_context(
    spark: SparkSession,
    folder: str,
    history=DEFAULT_HISTORY,
    target=DEFAULT_TARGET,
    use_fp1: bool = True,
    use_fp2: bool = True,
    use_fp3: bool = True,
    series_id: int | None = None,
) -> RunFeatures:
    """Facts of the folder's tables and one forecast run per championship, or for the given one alone."""
    tables = TimingTables.load(spark, folder)
    facts = SessionFacts(tables)
    series = tables.calendar if series_id is None else spark.range(series_id, series_id + 1).toDF("series_id")
    runs = per_series_runs(series, history, target, use_fp1, use_fp2, use_fp3)
    return RunFeatures(facts, runs)


def _facts(spark: SparkSession, folder: str) -> SessionFacts:
    return SessionFacts(TimingTables.load(spark, folder))


# --- lap aggregates -------------------------------------------------------


def session_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drivers of each session's current laps."""
    return lap_ops.session_drivers(_facts(spark, folder).laps)


def best_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest lap per driver and session in seconds."""
    return lap_ops.best_lap(_facts(spark, folder).laps)


def first_team(spark: SparkSession, folder: str) -> DataFrame:
    """Team of each driver's first lap per session, null kept."""
    return lap_ops.first_team(_facts(spark, folder).laps)


def session_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest lap of each practice session over all its laps."""
    return lap_ops.session_fastest_lap(_facts(spark, folder).laps)


def practice_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Gap of each driver's best practice lap to the session's fastest."""
    return lap_ops.practice_gap(_facts(spark, folder).laps)


def lap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Lap and sector times of current laps in seconds."""
    return lap_ops.lap_seconds(_facts(spark, folder).laps)


def driver_laps(spark: SparkSession, folder: str, target=DEFAULT_TARGET) -> DataFrame:
    """Current target Q laps of the drivers the target session classified."""
    facts = _facts(spark, folder)
    season, rnd = target
    laps = facts.laps.where((F.col("season") == season) & (F.col("round") == rnd) & (F.col("session_type") == "Q"))
    drivers = (
        result_ops.classified_results(facts.q_results)
        .where((F.col("season") == season) & (F.col("round") == rnd))
        .select("series_id", "driver")
        .distinct()
    )
    return laps.join(drivers, ["series_id", "driver"], "left_semi").select(
        "lap_id", "series_id", "driver", "team", "lap_number", "lap_time_us"
    )


# --- results ---------------------------------------------------------------


def classified_results(spark: SparkSession, folder: str) -> DataFrame:
    """Current Q results with a driver and a finite position."""
    return result_ops.classified_results(_facts(spark, folder).q_results)


def position_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Integer label of every current Q result row."""
    return result_ops.position_labels(_facts(spark, folder).q_results)


def results_current_classification(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published classification of every session (Q and SQ), all columns."""
    tables = TimingTables.load(spark, folder)
    return current_results(tables.results)


def calendar_current_version(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The latest published version of every calendar event, written as a table that each run replaces."""
    path = out_dir or scratch_path(spark, "current-calendar")
    current_calendar(TimingTables.load(spark, folder).calendar).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pole_sitters_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Official poles per team and season, as the results name the team."""
    poles = _facts(spark, folder).q_results.where(F.col("position") == 1.0)
    return poles.groupBy("series_id", "season", "team_name").agg(
        F.countDistinct("round").alias("poles"), F.count(F.lit(1)).alias("pole_rows")
    )


def classification_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every current classification: positions 1..n once each, each driver once.

    A multiset of n classified positions equals {1..n} exactly when every
    position is an integer in [1, n] and no value repeats, which is checked
    with counts per (session, position) instead of collecting the positions.
    """
    cur = current_results(TimingTables.load(spark, folder).results)
    finite = F.col("position").isNotNull() & ~F.isnan("position") & (F.abs("position") != float("inf"))
    base = cur.withColumn("_classified", finite)
    per_driver = (
        base.where(F.col("driver").isNotNull())
        .groupBy(*SESSION_KEYS, "driver")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*SESSION_KEYS)
        .agg(F.count(F.when(F.col("_n") > 1, True)).alias("repeated_drivers"))
    )
    per_position = (
        base.where("_classified")
        .groupBy(*SESSION_KEYS, "position")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count(F.when(F.col("_n") > 1, True)).alias("_repeated_positions"),
            F.count(F.when((F.col("position") != F.floor("position")) | (F.col("position") < 1), True)).alias("_bad"),
            F.max("position").alias("_max_position"),
        )
    )
    sessions = base.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_classified"), True)).alias("classified"),
        F.count(F.when(F.col("driver").isNull(), True)).alias("null_drivers"),
    )
    out = sessions.join(per_driver, SESSION_KEYS, "left").join(per_position, SESSION_KEYS, "left")
    ok = (F.col("classified") == 0) | (
        (F.col("_repeated_positions") == 0) & (F.col("_bad") == 0) & (F.col("_max_position") == F.col("classified"))
    )
    return out.select(
        *SESSION_KEYS, "rows", "classified",
        F.coalesce("repeated_drivers", F.lit(0)).cast("long").alias("repeated_drivers"),
        "null_drivers", ok.alias("positions_ok"),
    )


# --- scans -----------------------------------------------------------------


def schedule_scan(spark: SparkSession, folder: str, history=DEFAULT_HISTORY) -> DataFrame:
    """Scheduled rounds of the history seasons."""
    return scans.schedule_scan(TimingTables.load(spark, folder).calendar, history)


def history_scan(
    spark: SparkSession, folder: str, history=DEFAULT_HISTORY, series_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Admitted history rounds of every championship.

    Championships without any are written to ``out_dir`` as a table of
    failures; where ``series_id`` names a single one, that is an error.
    """
    rf = load_context(spark, folder, history=history, series_id=series_id)
    scans.report_failures(scans.history_failures(rf), out_dir or scratch_path(spark, "history-failures"), series_id)
    return rf.admitted.select(*WEEKEND_KEYS)


def practice_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current laps of switched-on practice sessions of admitted rounds."""
    rf = load_context(spark, folder)
    return scans.practice_laps(rf).select(
        "lap_id", "series_id", "season", "round", "session_type", "driver", "team", "lap_number", "lap_time_us",
        "received_at",
    )


def target_scan(
    spark: SparkSession, folder: str, target=DEFAULT_TARGET, series_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Current Q laps of the target session of every championship, in the calendar or not.

    Scheduled championships without any are written to ``out_dir`` as a table of
    failures; where ``series_id`` names a single one, that is an error.
    """
    rf = load_context(spark, folder, target=target, series_id=series_id)
    scans.report_failures(scans.target_failures(rf), out_dir or scratch_path(spark, "target-failures"), series_id)
    season, rnd = target
    laps = rf.facts.laps.where((F.col("session_type") == "Q") & (F.col("season") == season) & (F.col("round") == rnd))
    if series_id is not None:
        laps = laps.where(F.col("series_id") == series_id)
    return laps.select(
        "lap_id", "series_id", "season", "round", "driver", "team", "lap_number", "lap_time_us"
    )


def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded, missing, disabled and skipped history sessions."""
    return scans.session_coverage(load_context(spark, folder)).drop("run_id")


def session_union(spark: SparkSession, folder: str) -> DataFrame:
    """Laps of all admitted history sessions and the target session."""
    return scans.session_union(load_context(spark, folder)).select(
        "lap_id", "series_id", "season", "round", "session_type", "driver", "team", "lap_number", "lap_time_us"
    )


# --- training rows and statistics -------------------------------------------


def _target_classified(rf: RunFeatures) -> DataFrame:
    return rf.target_rows.select("series_id", "season", "round", "driver")


def classified_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Classified drivers with laps, of admitted history rounds and the target session."""
    rf = load_context(spark, folder)
    hist = rf.candidates.select("series_id", "season", "round", "driver")
    return hist.unionByName(_target_classified(rf)).distinct()


def label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each classified driver with the label of its first classified result row."""
    rf = load_context(spark, folder)
    hist = rf.candidates.select("series_id", "season", "round", "driver", "qual_position")
    target = rf.target_rows.select("series_id", "season", "round", "driver", "qual_position")
    return hist.unionByName(target).distinct()


def known_team_filter(spark: SparkSession, folder: str) -> DataFrame:
    """History candidates whose first Q lap names a team."""
    return load_context(spark, folder).known_team.select("series_id", "season", "round", "driver", "constructor")


def prior_season_results(spark: SparkSession, folder: str) -> DataFrame:
    """Classified results of admitted rounds before the target season."""
    return load_context(spark, folder).prior_results.select(
        "result_id", "series_id", "season", "round", "driver", "team_name", "position"
    )


def practice_gap_join(spark: SparkSession, folder: str) -> DataFrame:
    """Training candidates with their three practice gaps as columns."""
    return load_context(spark, folder).training_rows.select("series_id", "season", "round", "driver", *GAPS)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows before imputation."""
    return load_context(spark, folder).training_rows.drop("run_id")


def driver_avg_position(spark: SparkSession, folder: str) -> DataFrame:
    """Mean label per driver over the training rows."""
    rf = load_context(spark, folder)
    return rf.driver_form.withColumnRenamed("run_id", "series_id")


def global_driver_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per championship: the mean of the per-driver means."""
    return load_context(spark, folder).driver_fallback.withColumnRenamed("run_id", "series_id")


def gap_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with missing gaps filled by the column mean."""
    return load_context(spark, folder).imputed_training_rows.select(
        "series_id", "season", "round", "driver", "best_qual_time", *GAPS
    )


def constructor_season_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean truncated position per team and season of prior-season results."""
    return load_context(spark, folder).team_season_means.select(
        "series_id", "team_name", "season", "mean_position", "results"
    )


def constructor_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Recency-weighted team strength for the target season."""
    return load_context(spark, folder).team_strength.select("series_id", "team_name", "strength")


def global_constructor_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per championship: the mean truncated position of all prior rows, 10.0 when none."""
    return load_context(spark, folder).team_fallback.withColumnRenamed("run_id", "series_id")


def recency_weight_job(spark: SparkSession, folder: str, target_season: int = DEFAULT_TARGET[0]) -> DataFrame:
    """Recency weight of every calendar season for one target season."""
    seasons = TimingTables.load(spark, folder).calendar.select("season").distinct()
    t = F.lit(target_season)
    return seasons.select("season", years_ago("season", t).alias("years_ago"), recency_weight("season", t).alias("weight"))


def driver_form_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Target drivers with their historical form or the championship fallback."""
    tf = load_context(spark, folder).target_features
    return tf.select("series_id", "driver", "driver_avg_qual_pos", F.col("driver_used_fallback").alias("used_fallback"))


def constructor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Training and target rows with team strength by first-lap team."""
    rf = load_context(spark, folder)
    cols = ["series_id", "season", "round", "driver", "constructor", "constructor_strength",
            F.col("team_used_fallback").alias("used_fallback")]
    train = rf.training_features.select(F.lit("train").alias("split"), *cols)
    target = rf.target_features.select(F.lit("target").alias("split"), *cols)
    return train.unionByName(target).select(
        "series_id", "split", "season", "round", "driver", "constructor", "constructor_strength", "used_fallback"
    )


def target_gap_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows with the training mean of each practice gap."""
    return load_context(spark, folder).target_gaps.select("series_id", "driver", *GAPS)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete training matrix."""
    return load_context(spark, folder).training_features.select(
        "series_id", "season", "round", "driver", *FEATURES, "qual_position"
    )


def target_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the target session's classified drivers."""
    return load_context(spark, folder).target_features.select("series_id", "driver", *FEATURES, "qual_position")


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Model input of training and target rows: keys, six features in order, label."""
    rf = load_context(spark, folder)
    cols = ["series_id", "split", "season", "round", "driver", *FEATURES, "qual_position"]
    train = rf.training_features.withColumn("split", F.lit("train")).select(*cols)
    target = rf.target_features.withColumn("split", F.lit("target")).select(*cols)
    return train.unionByName(target)


def constructor_strength_by_target(
    spark: SparkSession, folder: str, first_target: int = 2019, last_target: int = 2026, first_season: int = 2018
) -> DataFrame:
    """Team strength for every championship and every target season in one pass.

    Each target season T uses all seasons from ``first_season`` to T-1 as
    history; the runs are rows, so all targets share the same scans and one
    aggregation.  The row with a null team name holds the fallback.
    """
    tables = TimingTables.load(spark, folder)
    runs = season_runs(tables.calendar, first_target, last_target, first_season)
    return strength_by_target(RunFeatures(SessionFacts(tables), runs))


# --- analytics over all sessions ---------------------------------------------


def _all_classified(facts: SessionFacts) -> DataFrame:
    return facts.classified


def driver_season_form(spark: SparkSession, folder: str) -> DataFrame:
    """Classified sessions, mean and best qualifying position per driver and season."""
    c = _all_classified(_facts(spark, folder))
    return c.groupBy("series_id", "season", "driver").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("qual_position").alias("mean_position"),
        F.min("qual_position").alias("best_position"),
    )


def classification_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Official position against the order of best laps in every Q session."""
    from paddock.operators.ranking import with_min_rank

    c = _all_classified(_facts(spark, folder)).select(
        *WEEKEND_KEYS, "driver", F.col("best_qual_time").alias("best_seconds"), F.col("qual_position").alias("official")
    )
    ranked = with_min_rank(c, WEEKEND_KEYS, "best_seconds", "lap_rank")
    return ranked.select(
        *WEEKEND_KEYS, "driver", "best_seconds", "official", "lap_rank",
        (F.col("lap_rank") != F.col("official")).alias("mismatch"),
    )


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's deficit to the session's fastest Q lap, in seconds and percent."""
    laps = _facts(spark, folder).laps.where(F.col("session_type") == "Q")
    per_driver = laps.groupBy(*WEEKEND_KEYS, "driver").agg(F.min("lap_time_us").alias("_best"))
    pole = per_driver.groupBy(*WEEKEND_KEYS).agg(F.min("_best").alias("_pole"))
    rows = per_driver.where(F.col("driver").isNotNull() & F.col("_best").isNotNull()).join(pole, WEEKEND_KEYS)
    gap = micros_to_seconds("_best") - micros_to_seconds("_pole")
    return rows.select(
        *WEEKEND_KEYS, "driver", micros_to_seconds("_best").alias("best_seconds"), gap.alias("gap_s"),
        (F.lit(100.0) * gap / micros_to_seconds("_pole")).alias("gap_pct"),
    )


def teammate_qualifying_duel(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head Q record against teammates per season, teams from first laps.

    Duels are counted without forming driver pairs: within a (session, team)
    group a driver's wins are the teammates with a slower best lap and its
    losses those with a faster one, which are rank counts inside the group.
    """
    from paddock.operators.ranking import rank_counts

    facts = _facts(spark, folder)
    q = facts.q_driver_laps.where(F.col("constructor").isNotNull() & F.col("best_qual_time").isNotNull())
    group = [*WEEKEND_KEYS, "constructor"]
    counts = rank_counts(q, group, "best_qual_time")
    sizes = q.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    rows = q.join(counts, [*group, "best_qual_time"]).join(sizes, group)
    rows = rows.select(
        "series_id", "season", "driver",
        (F.col("_size") - 1).alias("_duels"),
        (F.col("_size") - F.col("n_less") - F.col("n_equal")).alias("_wins"),
        F.col("n_less").alias("_losses"),
    ).where(F.col("_duels") > 0)
    return rows.groupBy("series_id", "season", "driver").agg(
        F.sum("_duels").cast("long").alias("duels"),
        F.sum("_wins").cast("long").alias("wins"),
        F.sum("_losses").cast("long").alias("losses"),
    )


def practice_qualifying_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekend, Spearman correlation of practice pace and the official Q order."""
    facts = _facts(spark, folder)
    practice = (
        facts.laps.where(F.col("session_type").isin("FP1", "FP2", "FP3") & F.col("driver").isNotNull())
        .groupBy(*WEEKEND_KEYS, "driver")
        .agg(F.min("lap_time_us").alias("practice"))
    )
    pairs = _all_classified(facts).join(practice, [*WEEKEND_KEYS, "driver"], "left")
    return spearman_by(pairs, WEEKEND_KEYS, "practice", "qual_position").select(*WEEKEND_KEYS, "pairs", "spearman")


def lap_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile valid lap times per session.

    ``percentile_approx`` keeps a mergeable sketch per group, so the estimate
    is built with partial aggregation and never gathers a session's laps in
    one place; its rank error is at most n/accuracy.
    """
    laps = _facts(spark, folder).laps.where(F.col("lap_time_us").isNotNull() & ~F.col("is_deleted"))
    q = F.percentile_approx("lap_time_us", [0.1, 0.5, 0.9], accuracy)
    agg = laps.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
    return agg.select(
        *SESSION_KEYS, "laps",
        *[micros_to_seconds(F.col("_q")[i]).alias(name) for i, name in enumerate(["p10_s", "p50_s", "p90_s"])],
    )


def team_lap_volume_approx(spark: SparkSession, folder: str, log_entries: int = 16) -> DataFrame:
    """Approximate distinct laps per team name.

    Theta sketches merge map-side, so a team holding a large share of all rows
    costs no more than others.  A sketch keeps up to ``2 ** log_entries`` hashes:
    counts below that are exact, larger ones have a standard error of 0.4%.
    """
    laps = TimingTables.load(spark, folder).laps.where(F.col("team").isNotNull())
    return laps.groupBy("team").agg(F.theta_sketch_estimate(F.theta_sketch_agg("lap_id", log_entries)).cast("long").alias("laps_est"))


def session_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per session feed-quality counts: resends, corrections, untimed, deleted, unattributed.

    Raw counts come from one pre-aggregation per (session, lap, version); the
    quality counts of the current laps come from the current-lap table.
    """
    tables = TimingTables.load(spark, folder)
    per_version = spread(tables.laps, "lap_id").groupBy(*SESSION_KEYS, "lap_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_lap = per_version.groupBy(*SESSION_KEYS, "lap_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    raw_counts = per_lap.groupBy(*SESSION_KEYS).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_laps"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("resends"),
        F.count(F.when(F.col("_versions") > 1, True)).alias("corrected_laps"),
    )
    cur_counts = SessionFacts(tables).laps.groupBy(*SESSION_KEYS).agg(
        F.count(F.when(F.col("lap_time_us").isNull(), True)).alias("untimed"),
        F.count(F.when(F.col("is_deleted"), True)).alias("deleted"),
        F.count(F.when(F.col("driver").isNull(), True)).alias("null_driver"),
        F.count(F.when(F.col("team").isNull(), True)).alias("null_team"),
    )
    return raw_counts.join(cur_counts, SESSION_KEYS, "left").select(
        *SESSION_KEYS, "rows", "distinct_laps", "resends", "corrected_laps",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["untimed", "deleted", "null_driver", "null_team"]],
    )


def average_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Average ranks of Q best laps within each weekend, ties sharing their mean rank."""
    b = lap_ops.best_lap(_facts(spark, folder).laps).where(
        (F.col("session_type") == "Q") & F.col("best_seconds").isNotNull()
    )
    return with_average_rank(b, WEEKEND_KEYS, "best_seconds", "avg_rank").select(
        *WEEKEND_KEYS, "driver", "best_seconds", "avg_rank"
    )


def stand_in_predictions(rf: RunFeatures) -> DataFrame:
    """Target rows scored by the floor of the driver's historical mean position.

    A model-free score used to exercise ranking, ordering, metrics and sinks
    with known ties.
    """
    return rf.target_features.select(
        "run_id", "series_id", "driver",
        F.floor("driver_avg_qual_pos").cast("double").alias("predicted_position"),
        F.col("qual_position").alias("actual_position"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]
