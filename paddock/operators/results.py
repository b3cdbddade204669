"""Qualifying-result operators over current classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import is_finite, position_label


def classified_results(cur_q_results: DataFrame) -> DataFrame:
    """Rows with a driver and a finite position; a driver with two such rows keeps both."""
    return cur_q_results.where(F.col("driver").isNotNull() & is_finite("position")).select(
        "result_id", "series_id", "season", "round", "driver", "position"
    )


def position_labels(cur_q_results: DataFrame) -> DataFrame:
    """Every current result row with its integer label (null when not classified)."""
    return cur_q_results.select(
        "result_id", "series_id", "season", "round", "driver",
        position_label("position").alias("qual_position"),
    )


def first_classified_label(cur_q_results: DataFrame) -> DataFrame:
    """Per session and driver, the label of the classified row with the smallest result_id.

    A conflicting later row for the same driver is ignored, so repeated result
    rows never multiply the rows they are joined to.
    """
    return (
        cur_q_results.where(F.col("driver").isNotNull() & is_finite("position"))
        .groupBy("series_id", "season", "round", "driver")
        .agg(F.min_by("position", "result_id").alias("_position"))
        .select("series_id", "season", "round", "driver", position_label("_position").alias("qual_position"))
    )
