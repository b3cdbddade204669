"""Feed ingest, merge and landing into persistent tables.

* ``ingest_laps`` / ``ingest_results`` read raw files with the declared
  schema, send invalid rows to a quarantine with the first failing rule, and
  append only rows not already in the clean table, so a rerun adds nothing.
* ``lap_corrections_merge`` upserts lap rows into a current-laps table keyed by
  lap_id; a row only replaces one with an older ``received_at``, so batches may
  come in any split and any order.
* ``land_sessions`` appends the rows of sessions not landed before; a session's
  rows are those received on the first day that brought any of them. Rows and
  session keys count once their batch is recorded as finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.current import spread
from paddock.session import scratch_path
from paddock.sources.commits import add_rows, finished_rows, new_step, record
from paddock.sources.keyed_table import merge_latest, path_exists
from paddock.sources.schemas import LAP_TIMING, SESSION_KEYS
from paddock.sources.tables import read_table

LAP_SESSION_TYPES = ["FP1", "FP2", "FP3", "SQ", "Q"]
RESULT_SESSION_TYPES = ["Q", "SQ"]


def lap_rule() -> F.Column:
    """Name of the first validity rule a lap row breaks, or null when valid."""
    times = ["lap_time_us", "sector1_us", "sector2_us", "sector3_us"]
    bad_time = None
    for t in times:
        cond = F.coalesce(F.col(t) <= 0, F.lit(False))
        bad_time = cond if bad_time is None else bad_time | cond
    return (
        F.when(F.col("driver").isNull(), "null_driver")
        .when(F.col("lap_number").isNull() | (F.col("lap_number") < 1), "bad_lap_number")
        .when(~F.coalesce(F.col("session_type").isin(LAP_SESSION_TYPES), F.lit(False)), "bad_session_type")
        .when(bad_time, "non_positive_time")
    )


def result_rule() -> F.Column:
    return (
        F.when(F.col("driver").isNull(), "null_driver")
        .when(~F.coalesce(F.col("session_type").isin(RESULT_SESSION_TYPES), F.lit(False)), "bad_session_type")
    )


def _ingest(spark, raw: DataFrame, rule: F.Column, key: list[str], out_dir: str, partition_cols: list[str]) -> DataFrame:
    ruled = spread(raw, *key).withColumn("_rule", rule)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    # Rows with equal keys are copies and break the same rule.
    valid = ruled.where(F.col("_rule").isNull()).drop("_rule").dropDuplicates(key)
    invalid = ruled.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule").dropDuplicates(key)
    if path_exists(spark, clean_path):
        valid = valid.join(spark.read.parquet(clean_path).select(*key), key, "left_anti")
    if path_exists(spark, quarantine_path):
        invalid = invalid.join(spark.read.parquet(quarantine_path).select(*key), key, "left_anti")
    # Each folder's rows are brought together first; else every task would write a file into every folder.
    valid.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(clean_path)
    invalid.write.mode("append").parquet(quarantine_path)
    return spark.read.schema(raw.schema).parquet(clean_path)


def ingest_laps(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Validate and land raw lap files; returns the clean table."""
    raw = read_table(spark, raw_path, "lap_timing")
    return _ingest(spark, raw, lap_rule(), ["lap_id", "received_at"], out_dir, ["series_id", "season"])


def ingest_results(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Validate and land raw classification files with non-finite positions made null."""
    raw = read_table(spark, raw_path, "session_results")
    pos = F.col("position")
    raw = raw.withColumn(
        "position", F.when(pos.isNull() | F.isnan(pos) | (F.abs(pos) == float("inf")), F.lit(None)).otherwise(pos)
    )
    return _ingest(spark, raw, result_rule(), ["result_id"], out_dir, ["series_id", "season"])


def lap_feed_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean lap table from the folder's raw lap feed."""
    clean = ingest_laps(spark, f"{folder}/lap_timing.parquet", out_dir or scratch_path(spark, "lap-ingest"))
    return clean.select(*read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing").columns)


def results_feed_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean classification table from the folder's raw results feed."""
    clean = ingest_results(spark, f"{folder}/session_results.parquet", out_dir or scratch_path(spark, "result-ingest"))
    return clean.select(*read_table(spark, f"{folder}/session_results.parquet", "session_results").columns)


# --- keyed merge ------------------------------------------------------------------


def lap_corrections_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the whole lap feed into a current-laps table, newest batch first.

    The feed is split into two batches by season and the later one is merged
    first, which shows that batch order does not matter.
    """
    table = out_dir or scratch_path(spark, "current-laps")
    laps = read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing")
    cut = laps.agg(F.percentile_approx("season", 0.5)).first()[0]
    merge_latest(spark, laps.where(F.col("season") > cut), table, ["lap_id"], "received_at")
    return merge_latest(spark, laps.where(F.col("season") <= cut), table, ["lap_id"], "received_at")


# --- session landing ---------------------------------------------------------------


LANDING_COLUMNS = ["lap_id", "series_id", "season", "round", "session_type", "driver", "car_number", "team",
                   "lap_number", "lap_time_us", "is_deleted", "lap_start_ts", "received_at"]


def _schema(columns: list[str]) -> str:
    return ", ".join(f"{c} {LAP_TIMING[c].dataType.simpleString()}" for c in columns)


def landed_laps(spark: SparkSession, table_path: str) -> DataFrame:
    """All landed lap rows."""
    return finished_rows(spark, table_path, "rows", _schema(LANDING_COLUMNS)).select(*LANDING_COLUMNS)


def land_sessions(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Append the rows of sessions not landed before; landed sessions are never refetched.

    Within a batch, a new session keeps only the distinct rows received on its
    first UTC day, so landing day by day or many days at once gives the same
    table.  A batch that was stopped before its record is as if it never came:
    what it wrote is not read, and its sessions land with the next batch.
    """
    batch = batch.select(*LANDING_COLUMNS).dropDuplicates(["lap_id", "received_at"])
    landed = finished_rows(spark, table_path, "sessions", _schema(SESSION_KEYS))
    batch = batch.join(landed, SESSION_KEYS, "left_anti").withColumn("_day", F.to_date("received_at"))
    first_day = batch.groupBy(*SESSION_KEYS).agg(F.min("_day").alias("_day"))
    step = new_step()
    add_rows(batch.join(first_day, [*SESSION_KEYS, "_day"], "left_semi").drop("_day"), table_path, "rows", step, "season")
    add_rows(first_day.drop("_day"), table_path, "sessions", step)
    record(spark, table_path, step)


def incremental_session_landing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the lap feed session by session; the feed is applied in two batches, then replayed."""
    table = out_dir or scratch_path(spark, "landing")
    laps = read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing")
    day = F.unix_date(F.to_date("received_at"))
    cut = laps.agg(F.percentile_approx(day, 0.5)).first()[0]
    first = laps.where(day <= F.lit(cut))
    land_sessions(spark, first, table)
    land_sessions(spark, laps, table)
    land_sessions(spark, first, table)
    return landed_laps(spark, table)

