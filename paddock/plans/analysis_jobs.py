"""Ready-to-run analyses over a data folder: who is fast and why, and how sure a forecast is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import micros_to_seconds
from paddock.models.effects import factor_effects
from paddock.models.places import place_chances
from paddock.operators.current import spread
from paddock.operators.teams import team_keys
from paddock.plans.features import RunFeatures, SessionFacts
from paddock.plans.forecast_jobs import qualifying_forecast_run, walk_forward_backtest
from paddock.plans.runs import per_series_runs
from paddock.sources.schemas import PRACTICE_SESSIONS, SESSION_KEYS
from paddock.sources.tables import TimingTables

#: Practice laps slower than this share of the session's fastest are out-laps, in-laps or traffic.
PUSH_LAP = 1.07


def driver_car_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How well each driver would qualify in an average car, and each season's car with an average driver.

    Uses the training rows of all seasons. A driver who changes teams links the
    cars, and a car the drivers, so that both can be told apart.
    """
    tables = TimingTables.load(spark, folder)
    runs = per_series_runs(tables.calendar)
    history = tables.calendar.select(F.col("series_id").alias("run_id"), "season").distinct()
    rows = RunFeatures(SessionFacts(tables), type(runs)(runs=runs.runs, history=history, targets=runs.targets)).training_rows
    found = factor_effects(rows, ["series_id"], {"driver": ["driver"], "car": ["constructor", "season"]}, "qual_position")
    return found.select(
        "series_id", "season", "driver", "constructor", F.col("n").alias("sessions"),
        (F.col("mean") + F.col("driver_effect")).alias("driver_level"), (F.col("mean") + F.col("car_effect")).alias("car_level"))


def tyre_adjusted_practice_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Practice pace of each driver and session as if all had driven equal tyres of equal age."""
    tables = TimingTables.load(spark, folder)
    laps = SessionFacts(tables).laps.where(
        F.col("session_type").isin(PRACTICE_SESSIONS) & (F.col("lap_time_us") > 0)
    ).dropna(subset=["driver", "compound", "tyre_life"])
    # Sessions are small and stay in one task from here on.
    laps = spread(laps.select(*SESSION_KEYS, "driver", "compound", "tyre_life", "lap_time_us"), *SESSION_KEYS, table=tables.laps)
    fastest = F.min("lap_time_us").over(Window.partitionBy(*SESSION_KEYS))
    pushed = laps.withColumn("_fastest", fastest).where(F.col("lap_time_us") <= F.lit(PUSH_LAP) * F.col("_fastest"))
    pushed = pushed.select(*SESSION_KEYS, "driver", "compound", "tyre_life", micros_to_seconds("lap_time_us").alias("seconds"))
    found = factor_effects(pushed, SESSION_KEYS, {"driver": ["driver"], "compound": ["compound"]}, "seconds", ("tyre_life",))
    pace = found.groupBy(*SESSION_KEYS, "driver").agg(
        F.sum("n").alias("laps"), F.first(F.col("mean") + F.col("driver_effect")).alias("pace_s"))
    best = pace.groupBy(*SESSION_KEYS).agg(F.min("pace_s").alias("_best"))
    return pace.join(best, SESSION_KEYS).select(*SESSION_KEYS, "driver", "laps", "pace_s", (F.col("pace_s") - F.col("_best")).alias("gap_s"))


def team_identity(spark: SparkSession, folder: str) -> DataFrame:
    """One key for every written team name of a championship, with the seasons in which it was used.

    Names come from laps and results, all versions included. The key lets a team
    keep its history when a sponsor is put before its name or when it is written
    in other case or spacing.
    """
    tables = TimingTables.load(spark, folder)
    used = tables.laps.select("series_id", F.col("team").alias("name"), "season").unionByName(
        tables.results.select("series_id", F.col("team_name").alias("name"), "season"))
    names = used.where("name is not null").groupBy("series_id", "name").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    keyed = team_keys(names, ["series_id"])
    return keyed.select("series_id", "name", "team_key", "first_season", "last_season",
                        F.count(F.lit(1)).over(Window.partitionBy("series_id", "team_key")).alias("team_names"))


def position_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's chance of pole and of a top-ten place in the forecast session, and the expected place.

    The forecast is taken to be as wrong as the backtest of the seasons 2021 to
    2024 was in the same championship.
    """
    past = walk_forward_backtest(spark, folder, 2021, 2024).select(
        "series_id", (F.col("actual_position") - F.col("predicted_position")).alias("error"))
    return place_chances(qualifying_forecast_run(spark, folder), past, ["series_id"])
