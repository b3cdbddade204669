"""CSV outputs of predictions and metrics, and their read-back.

Each output group (a championship or a request) gets its own folder holding
one CSV file with a header line and no index column; empty fields stand for
nulls.  Files are overwritten on rerun.  Rows are repartitioned by the group
so each group's file is written by one task, sorted as it must appear.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import ship_package

PREDICTION_COLUMNS = ["driver", "predicted_position", "actual_position"]
PREDICTION_SCHEMA = T.StructType([
    T.StructField("driver", T.StringType()),
    T.StructField("predicted_position", T.DoubleType()),
    T.StructField("actual_position", T.IntegerType()),
])
METRIC_SCHEMA = T.StructType([T.StructField("mae", T.DoubleType()), T.StructField("spearman", T.DoubleType())])


def write_by_group(df: DataFrame, path: str, group_col: str, sort_cols, replace: str = "static") -> None:
    """One sorted CSV file with a header for each value of the group column."""
    (
        df.repartition(group_col)
        .sortWithinPartitions(group_col, *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy(group_col)
        .option("header", True)
        .option("emptyValue", "")
        .csv(path)
    )


def write_predictions(scored: DataFrame, path: str, group_col: str = "series_id", replace: str = "static") -> None:
    """Predictions sorted by predicted position (nulls last), ties by driver."""
    rows = scored.select(group_col, *PREDICTION_COLUMNS)
    write_by_group(rows, path, group_col, [F.asc_nulls_last("predicted_position"), F.asc("driver")], replace)


def write_metrics(metrics: DataFrame, path: str, group_col: str = "series_id", replace: str = "static") -> None:
    """One row per group with columns mae, spearman; an undefined metric is an empty field."""
    write_by_group(metrics.select(group_col, "mae", "spearman"), path, group_col, [], replace)


def read_predictions(spark: SparkSession, path: str, group_col: str = "series_id") -> DataFrame:
    """Read written predictions back with their 1-based data line number.

    Each group's file is small and read by one task in file order, so the
    running id within the file gives the line order.
    """
    df = (
        spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    w = Window.partitionBy("_file").orderBy("_pos")
    group = F.regexp_extract("_file", rf"{group_col}=(-?\d+)", 1).cast("long")
    return df.select(
        group.alias(group_col), F.row_number().over(w).cast("int").alias("line"), *PREDICTION_COLUMNS
    )


def read_metrics(spark: SparkSession, path: str, group_col: str = "series_id") -> DataFrame:
    df = spark.read.schema(METRIC_SCHEMA).option("header", True).csv(path).withColumn("_file", F.input_file_name())
    group = F.regexp_extract("_file", rf"{group_col}=(-?\d+)", 1).cast("long")
    return df.select(group.alias(group_col), "mae", "spearman")


def _write_file(base: str, prefix: str, name: str, rows: pd.DataFrame) -> None:
    """Write a CSV file under a prefix, which cannot lead out of the base folder."""
    system, root = fs.FileSystem.from_uri(base)
    folder = root.rstrip("/") + posixpath.normpath(f"/{prefix.lstrip('/')}")
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(f"{folder}/{name}") as out:
        out.write(rows.to_csv(index=False).encode())


def write_request_files(scored: DataFrame, metrics: DataFrame, requests: DataFrame, base: str) -> None:
    """predictions.csv and metrics.csv of every request, under its output_prefix within the base folder.

    Requests name their files themselves, so the tasks write them, one request
    at a time. A repeated task writes the same files again. Metrics that a
    request does not ask for are empty fields.
    """
    # One slash after the scheme, as Hadoop writes local paths, is not a URI that Arrow reads.
    base = base.replace("file:/", "file:///", 1) if base.startswith("file:/") and not base.startswith("file://") else base
    wanted = requests.select(
        "request_id", "output_prefix", *[F.array_contains("metrics", m).alias(f"wants_{m}") for m in METRIC_SCHEMA.names])

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        lines = rows.sort_values(["predicted_position", "driver"], na_position="last")[PREDICTION_COLUMNS]
        _write_file(base, first.output_prefix, "predictions.csv", lines.astype({"actual_position": "Int64"}))
        values = {m: [first[m] if first[f"wants_{m}"] else None] for m in METRIC_SCHEMA.names}
        _write_file(base, first.output_prefix, "metrics.csv", pd.DataFrame(values))
        return pd.DataFrame({"request_id": [first.request_id]})

    ship_package()
    lines = scored.select("request_id", *PREDICTION_COLUMNS).join(wanted, "request_id").join(
        metrics.select("request_id", *METRIC_SCHEMA.names), "request_id", "left")
    # Few bytes make many files here, so the partitions are not to be merged by size.
    spread = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines.repartition(spread, "request_id").groupBy("request_id").applyInPandas(write, "request_id long").write.format("noop").mode("overwrite").save()
