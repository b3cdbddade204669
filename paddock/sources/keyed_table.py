"""Persistent tables with one row per key, which take batches of newer versions.

Rows lie in folders by a hash of their key. A batch rewrites only the folders
of its own keys, so its cost follows the part of the table that it touches.

Replacing a folder is not atomic. The new content of all touched folders is
therefore written to ``merging`` first. If a merge stops while it replaces
them, readers take these folders from there, and the next merge finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.current import TASK_ROWS, latest_per_key
from paddock.session import discard
from paddock.sources.commits import read_or_empty

BUCKET, SLICE = "key_bucket", "key_slice"
#: Chance gives some tasks several slices, so a slice is this part of what a task can hold.
SLICES_A_TASK = 4


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _read(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    schema = f"{schema}, {BUCKET} int"
    rows = read_or_empty(spark, f"{table_path}/rows", schema)
    if not path_exists(spark, f"{table_path}/merging/_SUCCESS"):
        return rows
    merging = read_or_empty(spark, f"{table_path}/merging", schema)
    return rows.join(merging.select(BUCKET).distinct(), BUCKET, "left_anti").select(merging.columns).union(merging)


def read_keyed(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The table's rows, one per key, with the columns of the schema; none before the first merge."""
    return _read(spark, table_path, _columns(schema)).drop(BUCKET)


def _replace_folders(spark: SparkSession, table_path: str, schema: str) -> None:
    merging = spark.read.schema(f"{schema}, {BUCKET} int").parquet(f"{table_path}/merging")
    merging.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(
        f"{table_path}/rows")


def merge_latest(
    spark: SparkSession, batch: DataFrame, table_path: str, key: list[str], version_col: str, buckets: int = 64
) -> DataFrame:
    """Upsert a batch and return the table: each key keeps the row with the greatest version.

    Batches may come in any split and order, and again. ``buckets`` must stay
    the same for a table. A bucket of many rows is merged in slices, by several tasks.
    """
    schema = _columns(batch.schema)
    if path_exists(spark, f"{table_path}/merging/_SUCCESS"):  # left by a merge that was stopped
        _replace_folders(spark, table_path, schema)
    batch = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    new = dict(batch.groupBy(BUCKET).count().collect())  # at most `buckets` numbers
    touched = list(new)
    if touched:
        current = read_or_empty(spark, f"{table_path}/rows", f"{schema}, {BUCKET} int").where(F.col(BUCKET).isin(touched))
        slices = -(-SLICES_A_TASK * (current.count() + sum(new.values())) // (TASK_ROWS * len(touched)))
        rows = current.select(batch.columns).union(batch).withColumn(SLICE, F.pmod(F.hash(*key), F.lit(slices)))
        rows = rows.repartition(slices * len(touched), BUCKET, SLICE) if slices > 1 else rows.repartition(BUCKET, SLICE)
        merged = latest_per_key(rows, [BUCKET, SLICE, *key], version_col).drop(SLICE)
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{table_path}/merging")
        _replace_folders(spark, table_path, schema)
        discard(spark, f"{table_path}/merging")
    return read_keyed(spark, table_path, batch.drop(BUCKET).schema)
