"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
every stage's result as Parquet and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.mixing import mix_documents
from paddock.llm.near_copies import near_copy_groups
from paddock.llm.packing import pack_documents
from paddock.llm.quality import quality_scores
from paddock.llm.repeats import without_repeats
from paddock.session import scratch_path

#: Passages of this many bytes, some forty words, are cut where they repeat.
PASSAGE_BYTES = 200


def _row() -> Column:
    """Names a row by its doc_id and text, so that rows without a doc_id or with the same one stay apart."""
    return F.xxhash64("doc_id", "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely junk than text, and those without any text."""
    return quality_scores(docs, docs.columns).where("quality >= 0.5").select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest doc_id, or any if none has one."""
    named = docs.withColumn("_row", _row())
    groups = near_copy_groups(named.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").dropDuplicates(["_row"])
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = named.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return named.join(kept.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere too; documents with nothing left go."""
    named = docs.withColumns({"_doc_id": F.col("doc_id"), "doc_id": _row()})
    cut = without_repeats(named, PASSAGE_BYTES).where("text <> ''")
    return cut.withColumn("doc_id", F.col("_doc_id")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the sources until they have their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
