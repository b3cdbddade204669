"""Mixing sources to target weights by capped water-filling.

Each source has a weight, and the mix is as large as the corpus. A source can
give at most ``max_epochs`` times its own words; what a capped source cannot
give is reshared among the others by weight until none is above its cap. That
fixed point is one water level: every source gives ``min(cap, level * weight)``.
With sources sorted by ``cap / weight`` the capped ones come first, and the
level is the largest of the levels found by capping the first 0, 1, 2, ...
sources, so two running sums over the small per-source table replace the
repeated resharing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text import WORD, word_count
from paddock.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of a part, over all sources.
PART_ROWS = 500


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = 3.0) -> DataFrame:
    """Target words of each source, from (source, source_size).

    Sources in code point order, null last, take the weights in turn. A source
    without words gets target 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn"))
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = F.pmod(F.col("turn"), F.lit(len(weights))) + 1
    rest = lambda c: F.sum(c).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everything)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / rest("weight"))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _fill(own: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size to add to one source, so that no other one would bring it nearer to its target.

    Takes the gap and the sizes at hand with their counts; goes from long to
    short through those that fit, and may close with one that reaches over.
    """
    gap, added = float(own["gap"].iloc[0]), {}
    for size, count in own.sort_values("size", ascending=False)[["size", "count"]].itertuples(index=False):
        if size <= gap:
            added[size] = min(count, int(gap // size))
            gap -= added[size] * size
    over = own.loc[(own["size"] > gap) & (own["size"] < 2 * gap) & (own["count"] > own["size"].map(added).fillna(0)), "size"]
    if len(over):
        added[over.min()] = added.get(over.min(), 0) + 1
    return own[["of", "size"]].assign(wanted=own["size"].map(added).fillna(0).astype("int64"))


def _with_copies(docs: DataFrame, kept: list[str], weights: tuple[float, ...], max_epochs: float, seed: int) -> DataFrame:
    """How often each row goes into the mix: doc (its kept columns), size, source_size, target, copies.

    Rows are dealt by a seeded hash into parts, and the parts of a source follow
    each other. The one more copy goes to the rows at the beginning of that
    order, as long as they are within the target, and then to those that fill
    the gap which the next row leaves. The gap is filled from the numbers of
    rows of each size, so no task sees the rows of a whole source.
    """
    parts = docs.count() // PART_ROWS + 1
    rows = docs.select(
        F.struct(*kept).alias("doc"), F.struct("source").alias("of"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("part", F.pmod("draw", F.lit(parts)))
    by_part = rows.groupBy("of", "part").agg(F.sum("size").alias("words"))
    sizes = by_part.groupBy("of").agg(F.sum("words").alias("source_size")).select("of.source", "source_size")
    targets = source_targets(sizes, weights, max_epochs).select(F.struct("source").alias("of"), "source_size", "target")
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("of", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, "of").transform(checkpointed)  # small, and read twice
    through = Window.partitionBy("of", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor(F.try_divide("target", "source_size"))
    placed = rows.join(starts, ["of", "part"]).withColumn("whole", F.coalesce(whole, F.lit(0))).withColumn(
        "more", F.col("start") + F.sum("size").over(through) <= F.col("target") - F.col("whole") * F.col("source_size"))

    found = placed.groupBy("of", "part", "more", "size").agg(
        F.count(F.lit(1)).alias("count"), F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("room")).transform(checkpointed)
    gaps = found.groupBy("of").agg((F.first("room") - F.sum(F.when(F.col("more"), F.col("size") * F.col("count")).otherwise(0))).alias("gap"))
    left = found.where("not more and size > 0")
    named = F.to_json("of").alias("of")
    at_hand = left.groupBy("of", "size").agg(F.sum("count").alias("count")).join(gaps, "of").where("size < 2 * gap")
    wanted = at_hand.select(named, "size", "count", "gap").groupBy("of").applyInPandas(_fill, "of string, size long, wanted long").where("wanted > 0")
    before = Window.partitionBy("of", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    open_ = left.withColumn("key", F.to_json("of")).join(wanted.withColumnRenamed("of", "key"), ["key", "size"]).select(
        "of", "part", "size", F.lit(False).alias("more"), (F.col("wanted") - F.coalesce(F.sum("count").over(before), F.lit(0))).alias("open"))
    own = Window.partitionBy("of", "part", "size", "more").orderBy("draw")
    fills = F.coalesce(F.row_number().over(own) <= F.col("open"), F.lit(False))
    return placed.join(open_.where("open > 0"), ["of", "part", "size", "more"], "left").select(
        "doc", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + (F.col("more") | fills).cast("long")).otherwise(0).alias("copies"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Words that the mix takes of each document, repeats counted.

    Documents are taken whole. Each is repeated as often as its source's rate,
    target / source size, has whole repetitions, and a seeded choice of them
    once more, so that no other document would bring the source's total nearer
    to its target. A null or empty text has size 0 and gives nothing; a null source
    is a source of its own; repeated rows each count.
    """
    return _with_copies(docs, ["doc_id"], weights, max_epochs, seed).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: the rows of the documents, unchanged, each as often as mix_plan takes it."""
    mixed = _with_copies(docs, docs.columns, weights, max_epochs, seed)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("doc.*")


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder at weights 5, 2, 1 and at most three epochs a source."""
    return mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
