"""Readers for the timing tables.

Each table is one Parquet dataset (a file or a folder of files, possibly
partitioned) read with its declared schema.  Filters and projections applied
later reach the Parquet scan through Catalyst, so callers select what they need
and the reader stays lazy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paddock.sources import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one timing table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


@dataclass(frozen=True)
class TimingTables:
    """The raw timing tables of one data folder, read lazily."""

    calendar: DataFrame
    laps: DataFrame
    results: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TimingTables":
        return cls(
            calendar=read_table(spark, f"{folder}/event_calendar.parquet", "event_calendar"),
            laps=read_table(spark, f"{folder}/lap_timing.parquet", "lap_timing"),
            results=read_table(spark, f"{folder}/session_results.parquet", "session_results"),
        )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder}/forecast_requests.parquet", "forecast_requests")
