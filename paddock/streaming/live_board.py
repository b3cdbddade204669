"""The live timing board: keyed streaming state that corrections can take back.

The stream's checkpointed state holds the latest version of every lap, and the
drivers and sessions that its versions named. A lap that changes is marked with
all of these as standing or not, so a correction takes it away from one driver
and gives it to another. The marks lie in a table by driver and lap. The drivers
whose marks changed get a new line on the board: taking a time away brings back
the next best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.ranking import with_min_rank
from paddock.session import discard, kept
from paddock.sources.keyed_table import merge_latest, read_keyed
from paddock.sources.schemas import SESSION_KEYS

DRIVER = [*SESSION_KEYS, "driver"]
LINE = "series_id long, season int, round int, session_type string, driver string, laps long, best_lap_us long"
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def lap_places(laps: DataFrame) -> DataFrame:
    """Each lap's latest version, and every driver and session that any of its versions named, from a stream of lap rows."""
    place = F.struct(*DRIVER).alias("place")
    time_us = F.when(~F.col("is_deleted"), F.col("lap_time_us")).alias("time_us")
    versions = laps.select("lap_id", F.struct(F.unix_micros("received_at").alias("received_us"), place, time_us).alias("version"))
    return versions.groupBy("lap_id").agg(F.max("version").alias("latest"), F.collect_set("version.place").alias("places"))


def _merge_changes(changed: DataFrame, batch_id: int, table_path: str) -> None:
    """Bring changed laps to all drivers they were ever given to, and these drivers' lines to the board."""
    spark = changed.sparkSession
    named = changed.select("lap_id", "latest", F.explode("places").alias("place")).where("place.driver is not null")
    marks, path = kept(named.select(  # written, so that the stream's state is updated once
        "place.*", "lap_id", "latest.received_us", "latest.time_us", (F.col("latest.place") == F.col("place")).alias("stands")
    ), "lap-marks")
    entries = merge_latest(spark, marks, f"{table_path}/laps", [*DRIVER, "lap_id"], "received_us")
    touched = marks.select(*[F.col(c).alias(f"_{c}") for c in DRIVER]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DRIVER]
    lines = entries.join(touched, same, "left_semi").groupBy(*DRIVER).agg(
        F.count_if("stands").alias("laps"), F.min(F.when(F.col("stands"), F.col("time_us"))).alias("best_lap_us"))
    merge_latest(spark, lines.withColumn("batch", F.lit(batch_id).cast("long")), f"{table_path}/lines", DRIVER, "batch")
    discard(spark, path)


def stream_board(laps: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the board up to date from a stream of lap rows, until the available files are read."""
    changes = lap_places(laps).writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: _merge_changes(changed, batch_id, table_path))
    changes.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_board(spark: SparkSession, table_path: str) -> DataFrame:
    """The board: laps, best valid lap and position of each driver and session; equal times share a position."""
    lines = read_keyed(spark, f"{table_path}/lines", StructType.fromDDL(f"{LINE}, batch long")).where("laps > 0")
    return with_min_rank(lines, SESSION_KEYS, "best_lap_us", "position").select(*DRIVER, "laps", "best_lap_us", "position")


def state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state in RocksDB, as keyed state needs."""
    own = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", PROVIDER)
    return own
