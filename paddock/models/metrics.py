"""Evaluation metrics of scored sessions, per group, as DataFrame aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import spearman as spearman_by

KNOWN_METRICS = ("mae", "spearman")


def _pairs(df: DataFrame, group_cols: list[str], pred: str, actual: str) -> DataFrame:
    return df.where(F.col(pred).isNotNull() & F.col(actual).isNotNull()).select(
        *group_cols, F.col(pred).cast("double").alias("_p"), F.col(actual).cast("double").alias("_a")
    )


def mae(df: DataFrame, group_cols: list[str], pred: str = "predicted_position",
        actual: str = "actual_position") -> DataFrame:
    """Mean absolute error per group; pairs with a null side are dropped."""
    return _pairs(df, group_cols, pred, actual).groupBy(*group_cols).agg(
        F.avg(F.abs(F.col("_a") - F.col("_p"))).alias("mae")
    )


def spearman(df: DataFrame, group_cols: list[str], pred: str = "predicted_position",
             actual: str = "actual_position") -> DataFrame:
    """Spearman correlation per group with average ranks for ties; null when undefined."""
    return spearman_by(_pairs(df, group_cols, pred, actual), group_cols, "_a", "_p").select(*group_cols, "spearman")


def metric_table(df: DataFrame, group_cols: list[str], pred: str = "predicted_position",
                 actual: str = "actual_position") -> DataFrame:
    """Both metrics per group, one wide row per group with at least one pair."""
    return mae(df, group_cols, pred, actual).join(spearman(df, group_cols, pred, actual), group_cols, "left")


def requested_metrics(requested: DataFrame, values: DataFrame, request_col: str, metrics_col: str,
                      group_cols: list[str]) -> DataFrame:
    """Long rows (request, metric_no, metric, value) for the known metrics each request names.

    Names match case-sensitively, duplicates count once, unknown names are
    ignored and the output order is always mae then spearman.
    """
    names = requested.select(request_col, *group_cols, F.explode(F.array_distinct(metrics_col)).alias("metric"))
    names = names.where(F.col("metric").isin(*KNOWN_METRICS))
    long_values = values.select(
        *group_cols,
        F.explode(F.array(
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
            F.struct(F.lit("spearman").alias("metric"), F.col("spearman").alias("value")),
        )).alias("_m"),
    ).select(*group_cols, F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value"))
    return names.join(long_values, [*group_cols, "metric"], "left").select(
        request_col,
        F.when(F.col("metric") == "mae", 1).otherwise(2).cast("int").alias("metric_no"),
        "metric", "value",
    )
