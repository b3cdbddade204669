"""Choice of forecast settings, and the list of forecasts that could not be made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.models.boosting import params_frame
from paddock.models.metrics import metric_table
from paddock.plans.features import RunFeatures, SessionFacts
from paddock.plans.forecast import DEFAULT_MODEL_PARAMS, DEFAULT_MODEL_TYPE, failures, forecast
from paddock.plans.forecast_jobs import request_validation
from paddock.plans.runs import per_series_runs, settings_runs
from paddock.session import checkpointed, scratch_path
from paddock.sources.tables import TimingTables, read_requests

HISTORY_LENGTHS, DEPTHS = (1, 3, 5), (3, 4, 5)
SETTINGS = ["history_length", "use_practice", "max_depth"]


def _accuracy(facts: SessionFacts, settings: DataFrame, season: int) -> DataFrame:
    """Scored sessions and mean metrics of each setting over the rounds of a season."""
    rf = RunFeatures(facts, settings_runs(facts.tables.calendar, settings, season))
    params = params_frame(settings, DEFAULT_MODEL_TYPE, DEFAULT_MODEL_PARAMS).drop("max_depth").join(
        settings.select("run_id", "max_depth"), "run_id")
    per_round = metric_table(forecast(rf, params).scored, ["run_id", "season", "round"])
    return per_round.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("mae").alias("mean_mae"), F.avg("spearman").alias("mean_spearman"))


def forecast_settings_search(
    spark: SparkSession, folder: str, season: int = 2024, history_lengths=HISTORY_LENGTHS, depths=DEPTHS
) -> DataFrame:
    """Find each championship's best history length, practice use and tree depth, and test the choice on the next season.

    Every combination forecasts all rounds of ``season`` from the seasons
    before; all models train in one job. The one with the smallest mean absolute
    error is chosen, the simpler one of equals, and forecasts the season after,
    which has no part in the choice.
    """
    tables = TimingTables.load(spark, folder)
    facts = SessionFacts(tables)
    choices = tables.calendar.select("series_id").distinct()
    for name, values in zip(SETTINGS, (history_lengths, (False, True), depths)):
        choices = choices.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    choices = choices.withColumn("run_id", F.xxhash64("series_id", *SETTINGS)).transform(checkpointed)
    tried = choices.join(_accuracy(facts, choices, season), "run_id").transform(checkpointed)
    best = Window.partitionBy("series_id").orderBy(F.round("mean_mae", 9), "history_length", "max_depth", "use_practice")
    tried = tried.withColumn("chosen", F.row_number().over(best) == 1).transform(checkpointed)
    tested = _accuracy(facts, tried.where("chosen").select("run_id", "series_id", *SETTINGS).transform(checkpointed), season + 1)
    return tried.join(tested.select("run_id", F.col("mean_mae").alias("test_mae")), "run_id", "left").select(
        "series_id", *SETTINGS, "sessions", "mean_mae", "mean_spearman", "chosen", "test_mae")


def forecast_failures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every championship and every request that cannot be forecast, with the first reason, written as a table.

    A championship counts if it stands in the calendar, the laps or the results,
    and is judged by the standard settings; a request by its own.
    """
    tables = TimingTables.load(spark, folder)
    facts = SessionFacts(tables)
    series = tables.calendar.select("series_id").unionByName(tables.laps.select("series_id")).unionByName(tables.results.select("series_id"))
    own = failures(RunFeatures(facts, per_series_runs(series))).select("series_id", F.lit(None).cast("long").alias("request_id"), "reason")
    requests = read_requests(spark, folder).dropDuplicates(["request_id"])
    asked = request_validation(facts, requests).where("not valid").join(requests.select("request_id", "series_id"), "request_id")
    path = out_dir or scratch_path(spark, "forecast-failures")
    own.unionByName(asked.select("series_id", "request_id", "reason")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
