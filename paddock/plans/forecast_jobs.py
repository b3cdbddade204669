"""Ready-to-run model, evaluation and output jobs over a data folder.

Each function takes a session and the folder of timing tables.  Jobs that
write files put them in a fresh folder under the session's checkpoint
directory unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.models import grouped
from paddock.models.boosting import MODEL_TYPES, N_BINS, BoostedTrees, resolve_params
from paddock.models.metrics import mae as mae_by, metric_table, requested_metrics, spearman as spearman_by
from paddock.plans.features import FEATURES, RunFeatures, SessionFacts
from paddock.plans.forecast import (
    DEFAULT_METRICS, DEFAULT_MODEL_PARAMS, DEFAULT_MODEL_TYPE, ROW_KEY, default_params, failures, forecast, ordered,
    train, write_outputs,
)
from paddock.plans.jobs import load_context, stand_in_predictions
from paddock.plans.runs import backtest_runs, request_runs
from paddock.plans.scans import report_failures
from paddock.session import checkpointed, scratch_path
from paddock.sources.commits import add_rows, finished_rows, new_step, record
from paddock.sources.sinks import read_metrics, read_predictions, write_metrics, write_predictions, write_request_files
from paddock.sources.tables import TimingTables, read_requests

# Settings of the plain boosted-tree fit (no regularisation terms).
GBT_PARAMS = {"n_estimators": 200, "max_depth": 4, "learning_rate": 0.05, "min_child_weight": 3.0,
              "subsample": 0.8, "random_state": 42}
#: Trees that grow before the running prediction is written.
TREE_BLOCK = 100


def _fitted(model) -> DataFrame:
    return model.fitted.select(
        "series_id", "season", "round", "driver", F.col("label").cast("int").alias("qual_position"), "fitted"
    )


def train_gbt(spark: SparkSession, folder: str, model_type: str = "gbt", params: dict | None = None) -> DataFrame:
    """In-sample fitted values of one plain boosted-tree model per championship."""
    rf = load_context(spark, folder)
    return _fitted(train(rf, default_params(rf, model_type, GBT_PARAMS if params is None else params)))


def train_regularized_gbt(
    spark: SparkSession, folder: str, params: dict | None = None, state_dir: str | None = None, block_trees: int = TREE_BLOCK
) -> DataFrame:
    """In-sample fitted values with the full regularised objective, one model per championship.

    The running prediction is written after each block of trees. Given the same
    ``state_dir``, a run that was stopped goes on from there.
    """
    rf = load_context(spark, folder)
    settings = default_params(rf, "xgboost", DEFAULT_MODEL_PARAMS if params is None else params)
    return _fitted(train(rf, settings, block_trees, state_dir))


def predict_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw predictions of the plain model for each championship's target rows."""
    rf = load_context(spark, folder)
    model = train(rf, default_params(rf, "gbt", GBT_PARAMS))
    return model.predict(rf.target_features).select("series_id", "driver", "predicted_position")


def tree_nodes(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The fitted trees of each championship's forecast model, one row per node, written as a table.

    Tree 0 is a single leaf with the mean label. Node 0 is a tree's root, and
    node n has the children 2n + 1 (values below the threshold) and 2n + 2.
    ``stored_predictions`` scores with the table in a later run.
    """
    path = model_dir or scratch_path(spark, "tree-nodes")
    rf = load_context(spark, folder)
    model = train(rf, default_params(rf, "xgboost", DEFAULT_MODEL_PARAMS))
    nodes = model.nodes.join(rf.runs.runs.select("run_id", "series_id"), "run_id").select("series_id", *grouped.NODE_TYPES)
    nodes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_predictions(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Predictions for each championship's target rows from trees that ``tree_nodes`` wrote, without fitting again."""
    model = BoostedTrees(model_col="series_id", features=FEATURES, nodes=spark.read.parquet(model_dir))
    target = load_context(spark, folder).target_features.join(model.base.select("series_id"), "series_id", "left_semi")
    return model.predict(target).select("series_id", "driver", "predicted_position")


def tree_row_sample(spark: SparkSession, folder: str, trees: int = 200, subsample: float = 0.8,
                    seed: int = 42) -> DataFrame:
    """Rows kept by each tree's sample: the same draw the trainer makes."""
    rows = load_context(spark, folder).training_features.select(*ROW_KEY)
    per_tree = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"))
    kept = per_tree.where(grouped.row_in_tree(F.lit(seed), F.col("tree"), ROW_KEY, F.lit(subsample)))
    return kept.select("series_id", F.col("tree").cast("int").alias("tree"), "season", "round", "driver")


def feature_quantile_bins(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile bin boundaries of each training feature per championship."""
    tf = load_context(spark, folder).training_features
    long = tf.select(
        "series_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in FEATURES])).alias("_x"),
    ).select("series_id", "_x.feature", "_x.v").where(F.col("v").isNotNull())
    probs = [b / N_BINS for b in range(1, N_BINS)]
    bounds = long.groupBy("series_id", "feature").agg(F.percentile_approx("v", probs, accuracy).alias("_b"))
    return bounds.select(
        "series_id", "feature", F.posexplode("_b").alias("_i", "upper_bound")
    ).select("series_id", "feature", (F.col("_i") + 1).cast("int").alias("bin_no"), "upper_bound")


# --- stand-in score evaluation and sinks --------------------------------------


def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in scored target rows, materialised once because ranks read them several times."""
    return stand_in_predictions(load_context(spark, folder)).transform(checkpointed)


def mae(spark: SparkSession, folder: str) -> DataFrame:
    """MAE of the stand-in score per championship."""
    return mae_by(_stand_in(spark, folder), ["series_id"])


def spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of the stand-in score per championship."""
    return spearman_by(_stand_in(spark, folder), ["series_id"])


def predicted_order(spark: SparkSession, folder: str) -> DataFrame:
    """Target drivers in predicted order per championship."""
    return ordered(_stand_in(spark, folder), ["series_id"]).select(
        "series_id", "order_no", "driver", "predicted_position", "actual_position"
    )


def predictions_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each championship's predictions as CSV and return the files read back."""
    out = out_dir or scratch_path(spark, "predictions")
    write_predictions(_stand_in(spark, folder), out, "series_id")
    return read_predictions(spark, out, "series_id")


def metrics_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each championship's metrics as a one-row CSV and return the files read back."""
    out = out_dir or scratch_path(spark, "metrics")
    write_metrics(metric_table(_stand_in(spark, folder), ["series_id"]), out, "series_id")
    return read_metrics(spark, out, "series_id")


def evaluate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics each request asks for, over its championship's stand-in pairs."""
    requests = read_requests(spark, folder).dropDuplicates(["request_id"]).select("request_id", "series_id", "metrics")
    values = metric_table(_stand_in(spark, folder), ["series_id"])
    return requested_metrics(requests, values, "request_id", "metrics", ["series_id"])


# --- whole jobs -----------------------------------------------------------------


def qualifying_forecast_run(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    series_id: int | None = None,
    model_type: str = DEFAULT_MODEL_TYPE,
    model_params: dict | None = None,
    metrics=DEFAULT_METRICS,
    **sessions,
) -> DataFrame:
    """The whole forecast for every championship: fit, score, evaluate and write outputs.

    ``sessions`` are the settings of ``load_context``: history, target, use_fp1,
    use_fp2 and use_fp3. Championships that cannot be forecast are written to
    ``failures`` with the reason, and the others go on; where ``series_id`` names
    a single one, that is an error.
    """
    out = out_dir or scratch_path(spark, "forecast")
    rf = load_context(spark, folder, series_id=series_id, **sessions)
    if series_id is not None:
        report_failures(failures(rf), f"{out}/failures", series_id)
    result = forecast(rf, default_params(rf, model_type, model_params))
    write_outputs(spark, result, rf, out, metrics)
    return result.scored.select("series_id", "driver", "predicted_position", "actual_position", "order_no")


def request_validation(facts: SessionFacts, requests: DataFrame) -> DataFrame:
    """Whether each distinct request can run, and if not, the first reason."""
    reqs = requests.dropDuplicates(["request_id"])
    rf = RunFeatures(facts, request_runs(reqs))
    admitted = rf.admitted.select("run_id").distinct().withColumn("_admitted", F.lit(True))
    with_rows = rf.training_rows.select("run_id").distinct().withColumn("_rows", F.lit(True))
    q_laps = facts.driver_sessions.where("session_type = 'Q'").select("series_id", "season", "round").distinct()
    targets = rf.runs.targets.join(q_laps, ["series_id", "season", "round"], "left_semi").select(
        "run_id", F.lit(True).alias("_target")
    )
    joined = (
        reqs.withColumnRenamed("request_id", "run_id")
        .join(admitted, "run_id", "left").join(with_rows, "run_id", "left").join(targets, "run_id", "left")
    )
    reason = (
        F.when(~F.col("model_type").isin(*MODEL_TYPES), "unknown_model_type")
        .when(F.col("history_seasons").isNull() | (F.size("history_seasons") == 0), "no_history")
        .when(F.col("_target").isNull(), "no_target")
        .when(F.col("_admitted").isNull(), "no_history_round")
        .when(F.col("_rows").isNull(), "no_training_rows")
    )
    return joined.select(F.col("run_id").alias("request_id"), reason.isNull().alias("valid"), reason.alias("reason"))


def forecast_request_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check every request and give the first reason it cannot run; the report is written as a table."""
    tables = TimingTables.load(spark, folder)
    requests = read_requests(spark, folder)
    report = request_validation(SessionFacts(tables), requests).transform(checkpointed)
    report.write.mode("overwrite").parquet(out_dir or scratch_path(spark, "request-validation"))
    return report


#: Requests that are forecast together at least; a stopped batch goes on after its last finished block.
BLOCK_REQUESTS = 1000
#: Each block reads the facts of all sessions, so their number does not grow with the requests.
MOST_BLOCKS = 4
REQUEST_ROWS = "request_id long, driver string, predicted_position double, actual_position int"


def request_blocks(requests: int, block_requests: int) -> int:
    """How many blocks a batch of requests is run in."""
    return min(-(-requests // block_requests), MOST_BLOCKS)


def batch_forecast_requests(
    spark: SparkSession, folder: str, out_dir: str | None = None, block_requests: int = BLOCK_REQUESTS
) -> DataFrame:
    """Run every valid request with its own settings; a block of requests is one training job.

    Each request gets ``predictions.csv`` and ``metrics.csv`` under its
    ``output_prefix`` within ``out_dir``, or in a folder of its own id there
    where several requests name the same prefix. ``validation`` says which
    requests cannot run and why. A block is recorded once all its files are
    written, and a rerun with the same ``out_dir`` skips the requests of recorded blocks.
    """
    base = out_dir or scratch_path(spark, "batch")
    requests = read_requests(spark, folder).dropDuplicates(["request_id"])
    facts = SessionFacts(TimingTables.load(spark, folder))
    report = request_validation(facts, requests).transform(checkpointed)
    report.write.mode("overwrite").parquet(f"{base}/validation")
    taken = requests.groupBy("output_prefix").agg((F.count("*") > 1).alias("_shared"))
    own = F.concat("output_prefix", F.lit("/request_id="), "request_id")
    valid = requests.join(report.where("valid").select("request_id"), "request_id", "left_semi").join(taken, "output_prefix")
    todo = valid.withColumn("output_prefix", F.when(F.col("_shared"), own).otherwise(F.col("output_prefix"))).drop("_shared").join(
        finished_rows(spark, base, "requests", "request_id long"), "request_id", "left_anti").transform(checkpointed)
    blocks = request_blocks(todo.count(), block_requests)
    for block in range(blocks):
        part = todo.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == block)
        if part.isEmpty():
            continue
        result = forecast(RunFeatures(facts, request_runs(part)), resolve_params(part.withColumnRenamed("request_id", "run_id")))
        scored = result.scored.withColumnRenamed("run_id", "request_id")
        write_request_files(scored, result.metrics.withColumnRenamed("run_id", "request_id"), part, base)
        step = new_step()
        add_rows(scored.select("request_id", "driver", "predicted_position", "actual_position"), base, "rows", step)
        add_rows(part.select("request_id"), base, "requests", step)
        record(spark, base, step)
    return finished_rows(spark, base, "rows", REQUEST_ROWS)


def walk_forward_backtest(spark: SparkSession, folder: str, first_season: int = 2021, last_season: int = 2025,
                          out_dir: str | None = None) -> DataFrame:
    """Score every round of each season with a model trained on the three seasons before.

    One model per (championship, season); all are trained in one job.  The
    predictions are persisted as a table partitioned by season.
    """
    tables = TimingTables.load(spark, folder)
    rf = RunFeatures(SessionFacts(tables), backtest_runs(tables.calendar, first_season, last_season))
    result = forecast(rf, default_params(rf))
    rows = result.scored.select("series_id", "season", "round", "driver", "predicted_position", "actual_position")
    path = out_dir or scratch_path(spark, "backtest")
    rows.write.mode("overwrite").partitionBy("season").parquet(path)
    return spark.read.parquet(path).select(
        "series_id", "season", "round", "driver", "predicted_position", "actual_position"
    )


def backtest_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest accuracy per championship and season: sessions, mean MAE, mean Spearman."""
    rows = walk_forward_backtest(spark, folder)
    per_round = metric_table(rows, ["series_id", "season", "round"])
    return per_round.groupBy("series_id", "season").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("mae").alias("mean_mae"), F.avg("spearman").alias("mean_spearman")
    )
