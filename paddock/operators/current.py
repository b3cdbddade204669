"""Resolve feed tables to their current versions.

The timing feed resends rows, corrects laps with later rows and republishes
whole classifications.  Every downstream job reads the current version:

* a lap is its row with the latest ``received_at`` (per ``lap_id``);
* a qualifying classification is the set of rows with the latest
  ``published_at`` of its session, each ``result_id`` once;
* a calendar event is its row with the latest ``published_at``.

All three are one shuffle keyed by the entity (lap, session, event); the keys
are close to unique, so no task receives a hot key. Laps are dealt over more
tasks the more there are, so that no task sorts more than it can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.schemas import SESSION_KEYS

#: Lap rows that a task sorts, some hundred megabytes.
TASK_ROWS = 1 << 20


def spread(rows: DataFrame, *key: str, table: DataFrame | None = None) -> DataFrame:
    """Deal rows by key over enough tasks for the size of their table, if the session has fewer partitions.

    ``table`` is the stored table that the rows come from, if not themselves one.
    Counting it reads no rows, only what its files say of their length.
    """
    tasks = -(-(table or rows).count() // TASK_ROWS)
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if few else rows.repartition(tasks, *key)


def latest_per_key(df: DataFrame, key_cols: list[str], version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest version value.

    Rows equal in key and version are copies in these feeds, so the choice
    among them does not change any value.
    """
    w = Window.partitionBy(*key_cols).orderBy(F.col(version_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_laps(laps: DataFrame) -> DataFrame:
    """One row per lap_id: its latest received version, all columns unchanged."""
    return latest_per_key(spread(laps, "lap_id"), ["lap_id"], "received_at")


def current_results(results: DataFrame, session_types: list[str] | None = None) -> DataFrame:
    """Rows of the latest published classification of each session, exact resends once.

    Both windows are keyed by the session (the second adds ``result_id``), so
    Spark plans a single exchange for them.
    """
    if session_types is not None:
        results = results.where(F.col("session_type").isin(session_types))
    session = Window.partitionBy(*SESSION_KEYS)
    copies = Window.partitionBy(*SESSION_KEYS, "result_id").orderBy("published_at")
    return (
        results.withColumn("_latest", F.max("published_at").over(session))
        .where(F.col("published_at") == F.col("_latest"))
        .withColumn("_rn", F.row_number().over(copies))
        .where(F.col("_rn") == 1)
        .drop("_latest", "_rn")
    )


def current_calendar(calendar: DataFrame) -> DataFrame:
    """One row per event_id: its latest published version, all columns unchanged."""
    return latest_per_key(calendar, ["event_id"], "published_at")
