"""The forecast job: features, one model per run, scoring, metrics and outputs.

``forecast`` runs the whole pipeline for any set of runs at once - one per
championship, one per request, or one per backtest season - so training,
scoring and evaluation are single Spark jobs over all runs rather than a loop.
Runs that cannot proceed (no admitted history round, no target session, no
training rows) are reported in ``failures`` and the others go on.

The features include the qualifying session being predicted (its best lap)
and driver form that contains each training row's own label, so predictions
explain a finished session rather than forecast an upcoming one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import checkpointed
from paddock.models import grouped
from paddock.models.boosting import BoostedTrees, params_frame
from paddock.models.metrics import KNOWN_METRICS, metric_table
from paddock.plans import scans
from paddock.plans.features import FEATURES, RunFeatures
from paddock.sources.schemas import WEEKEND_KEYS

ROW_KEY = ["series_id", "season", "round", "driver"]

# Model settings of the standard single forecast.
DEFAULT_MODEL_TYPE = "xgboost"
DEFAULT_MODEL_PARAMS = {
    "n_estimators": 200, "max_depth": 4, "learning_rate": 0.05, "min_child_weight": 3.0, "subsample": 0.8,
    "colsample_bytree": 0.8, "reg_alpha": 0.1, "reg_lambda": 1.0, "random_state": 42,
}
DEFAULT_METRICS = ("mae", "spearman")


@dataclass
class ForecastResult:
    model: BoostedTrees
    scored: DataFrame      # run_id, series_id, season, round, driver, predicted_position, actual_position, order_no
    metrics: DataFrame     # run_id, series_id, season, round, mae, spearman
    failures: DataFrame    # run_id, series_id, reason


def train(rf: RunFeatures, params: DataFrame, block_trees: int | None = None, state_dir: str | None = None) -> BoostedTrees:
    """Fit one model per run on its training features (rows without a label are skipped), in blocks of trees if asked to."""
    return grouped.fit(rf.training_features, params, FEATURES, "qual_position", ROW_KEY, block_trees=block_trees, state_dir=state_dir)


def ordered(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add order_no: ascending prediction within the group, nulls last, ties by driver.

    The window holds one target session's drivers, a size fixed by the sport.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("predicted_position"), F.asc("driver"))
    return scored.withColumn("order_no", F.row_number().over(w).cast("int"))


def failures(rf: RunFeatures) -> DataFrame:
    """One row (run_id, series_id, reason) per run that cannot go on, with its first reason."""
    found = rf.runs.runs.select("run_id", "series_id")
    q_laps = rf.facts.driver_sessions.where("session_type = 'Q'").select(*WEEKEND_KEYS).distinct()
    target = rf.runs.targets.join(q_laps, WEEKEND_KEYS, "left_semi")
    for flag, rows in (("_target", target), ("_admitted", rf.admitted), ("_rows", rf.written_training_rows)):
        found = found.join(rows.select("run_id").distinct().withColumn(flag, F.lit(True)), "run_id", "left")
    reason = (
        F.when(F.col("_target").isNull(), "no_target")
        .when(F.col("_admitted").isNull(), "no_history_round")
        .when(F.col("_rows").isNull(), "no_training_rows")
    )
    return found.select("run_id", "series_id", reason.alias("reason")).where("reason is not null")


def forecast(rf: RunFeatures, params: DataFrame) -> ForecastResult:
    """Train, score every target session of every run, and evaluate per target session."""
    model = train(rf, params)
    target = rf.target_features.transform(checkpointed)
    scored = model.predict(target.join(model.base.select("run_id"), "run_id", "left_semi")).select(
        "run_id", "series_id", "season", "round", "driver", "predicted_position",
        F.col("qual_position").alias("actual_position"),
    )
    session = ["run_id", "series_id", "season", "round"]
    scored = ordered(scored, session).transform(checkpointed)
    return ForecastResult(model=model, scored=scored, metrics=metric_table(scored, session), failures=failures(rf))


def default_params(rf: RunFeatures, model_type: str = DEFAULT_MODEL_TYPE, params: dict | None = None) -> DataFrame:
    """The same model settings for every run; an unknown model type raises ValueError."""
    return params_frame(rf.runs.runs, model_type, dict(DEFAULT_MODEL_PARAMS if params is None else params))


def write_outputs(
    spark: SparkSession, result: ForecastResult, rf: RunFeatures, out_dir: str, metrics=DEFAULT_METRICS
) -> None:
    """Predictions and metrics CSVs per championship, the session coverage and the failed runs.

    A metric that is not asked for is an empty field.
    """
    from paddock.sources.sinks import write_metrics, write_predictions

    write_predictions(result.scored, f"{out_dir}/predictions", "series_id")
    unwanted = {m: F.lit(None).cast("double") for m in KNOWN_METRICS if m not in metrics}
    write_metrics(result.metrics.withColumns(unwanted), f"{out_dir}/metrics", "series_id")
    scans.session_coverage(rf).write.mode("overwrite").parquet(f"{out_dir}/session_coverage")
    result.failures.write.mode("overwrite").parquet(f"{out_dir}/failures")
