"""Lap aggregates per session and driver.

Every function takes *current* laps (see :mod:`paddock.operators.current`) and
aggregates before anything is joined, so later joins and windows see one row
per driver and session rather than one per lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import micros_to_seconds
from paddock.sources.schemas import PRACTICE_SESSIONS, SESSION_KEYS


def session_drivers(cur_laps: DataFrame) -> DataFrame:
    """Distinct non-null drivers of each session's laps, timed or not."""
    return cur_laps.where(F.col("driver").isNotNull()).select(*SESSION_KEYS, "driver").distinct()


def best_lap(cur_laps: DataFrame) -> DataFrame:
    """Each driver's fastest lap per session in seconds; null when no lap is timed.

    Deleted laps count because their time stays in the feed.
    """
    return (
        cur_laps.where(F.col("driver").isNotNull())
        .groupBy(*SESSION_KEYS, "driver")
        .agg(micros_to_seconds(F.min("lap_time_us")).alias("best_seconds"))
    )


def first_team(cur_laps: DataFrame) -> DataFrame:
    """Team on each driver's first lap of a session, null when that lap has none.

    The first lap is the smallest lap_number (a missing number sorts last),
    ties broken by the smallest lap_id.  ``min_by`` keeps a null team instead
    of skipping to a later lap.
    """
    order = F.struct(F.col("lap_number").isNull().alias("nl"), F.col("lap_number"), F.col("lap_id"))
    return (
        cur_laps.where(F.col("driver").isNotNull())
        .groupBy(*SESSION_KEYS, "driver")
        .agg(F.min_by("team", order).alias("constructor"))
    )


def session_fastest_lap(cur_laps: DataFrame, session_types: list[str] | None = None) -> DataFrame:
    """Fastest lap in seconds over all laps of each session, whoever drove it."""
    types = session_types or PRACTICE_SESSIONS
    return (
        cur_laps.where(F.col("session_type").isin(types))
        .groupBy(*SESSION_KEYS)
        .agg(micros_to_seconds(F.min("lap_time_us")).alias("fastest_seconds"))
    )


def practice_gap(cur_laps: DataFrame, session_types: list[str] | None = None) -> DataFrame:
    """Each driver's best lap minus the session's fastest lap, in seconds.

    The session minimum includes laps of reserve drivers and of rows with no
    driver, so it is computed from a per-(session, driver) pre-aggregate that
    keeps the null-driver group; the join then attaches one row per session.
    """
    types = session_types or PRACTICE_SESSIONS
    per_driver = (
        cur_laps.where(F.col("session_type").isin(types))
        .groupBy(*SESSION_KEYS, "driver")
        .agg(F.min("lap_time_us").alias("best_us"))
    )
    return gap_to_fastest(per_driver)


def gap_to_fastest(per_driver: DataFrame) -> DataFrame:
    """Gaps in seconds from one row per session and driver (null driver included) with the best lap ``best_us``."""
    fastest = per_driver.groupBy(*SESSION_KEYS).agg(F.min("best_us").alias("_fastest_us"))
    return (
        per_driver.where(F.col("driver").isNotNull())
        .join(fastest, SESSION_KEYS)
        .select(
            *SESSION_KEYS,
            "driver",
            (micros_to_seconds("best_us") - micros_to_seconds("_fastest_us")).alias("gap"),
        )
    )


def lap_seconds(cur_laps: DataFrame) -> DataFrame:
    """Lap and sector durations of each lap in fractional seconds."""
    return cur_laps.select(
        "lap_id",
        micros_to_seconds("lap_time_us").alias("lap_seconds"),
        micros_to_seconds("sector1_us").alias("sector1_s"),
        micros_to_seconds("sector2_us").alias("sector2_s"),
        micros_to_seconds("sector3_us").alias("sector3_s"),
    )
