"""Structured Streaming jobs over the lap feed.

The feed is read as a file stream with the declared schema, oldest file
first.  No watermark is set: corrections and late laps may arrive at any
delay and must never be dropped.

* ``stream_current_laps`` upserts every micro-batch into the current-laps
  table, which has one row per lap_id.  Progress is checkpointed, so a restart
  resumes without loss, and merging a replayed batch again changes nothing.
* ``stream_late_laps`` is a stateful streaming aggregation per session with
  checkpointed state; each trigger rewrites the full result table.
* ``live_session_leaderboard`` keeps the timing board in streaming state, so a
  correction that deletes or restores a lap changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.session import scratch_path
from paddock.sources.keyed_table import merge_latest, read_keyed
from paddock.sources.schemas import LAP_TIMING, SESSION_KEYS
from paddock.streaming.live_board import read_board, state_session, stream_board

STREAM_COLUMNS = ["lap_id", "series_id", "season", "round", "session_type", "driver", "team", "lap_number",
                  "lap_time_us", "is_deleted", "lap_start_ts", "received_at"]


#: Bytes of new files that one micro-batch takes. Each batch costs a merge, so many small files go together.
BATCH_BYTES = 4 << 30


def read_lap_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The lap feed as a stream of Parquet files, read with the declared schema.

    ``source`` is a folder of feed files, or a single file, which is then
    watched in its folder by name. A micro-batch takes BATCH_BYTES of files, or
    ``files_per_trigger`` files where that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(LAP_TIMING).option(*limit).option("latestFirst", False)
    if not _is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader, source = reader.option("pathGlobFilter", name), folder
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_current_laps(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Run the stream until the available files are consumed, maintaining the current-laps table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch.select(*STREAM_COLUMNS), table_path, ["lap_id"], "received_at")

    query = (
        read_lap_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def lap_stream_landing(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the folder's lap feed into the current-laps table and return it."""
    base = out_dir or scratch_path(spark, "lap-stream")
    stream_current_laps(spark, f"{folder}/lap_timing.parquet", f"{base}/current", f"{base}/_checkpoint", files_per_trigger)
    return read_keyed(spark, f"{base}/current", StructType([LAP_TIMING[c] for c in STREAM_COLUMNS]))


def live_session_leaderboard(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The timing board after streaming all available files of the lap feed.

    Run again with the same ``out_dir``, it goes on from its state with the files that are new.
    """
    base = out_dir or scratch_path(spark, "live-board")
    laps = read_lap_stream(state_session(spark), f"{folder}/lap_timing.parquet", files_per_trigger)
    stream_board(laps, f"{base}/board", f"{base}/_checkpoint")
    return read_board(spark, f"{base}/board")


def stream_late_laps(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     late_after_s: int = 3600) -> None:
    """Stateful count of late rows per session; every row counts, however late."""
    delay = F.unix_micros("received_at") - F.unix_micros("lap_start_ts")
    agg = read_lap_stream(spark, source).groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(delay > F.lit(late_after_s * 1_000_000), True)).alias("late_rows"),
        F.max(delay).alias("_max_delay_us"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def late_lap_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per session: all rows, rows more than an hour late, and the largest delay in seconds."""
    base = out_dir or scratch_path(spark, "late-laps")
    stream_late_laps(spark, f"{folder}/lap_timing.parquet", f"{base}/report", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/report").select(
        *SESSION_KEYS, F.col("total_rows").cast("long"), F.col("late_rows").cast("long"),
        (F.col("_max_delay_us") / F.lit(1_000_000.0)).alias("max_delay_s"),
    )
