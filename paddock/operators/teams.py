"""One key for all the names under which a team was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: str | Column) -> Column:
    """A name in lower case, without outer spaces and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def team_keys(names: DataFrame, group_cols: list[str], name_col: str = "name") -> DataFrame:
    """Add team_key to a table of distinct names: the shortest plain name in the group that the name ends with.

    A renamed team puts a sponsor before its old name, so the endings of a name,
    cut before each of its words, are looked up among the plain names of the
    group. That is a join by equality over a few rows for each name; names are
    never compared in pairs.
    """
    plain = names.withColumn("_plain", plain_name(name_col))
    known = plain.select(*group_cols, F.col("_plain").alias("_ending")).distinct()
    parts = F.split("_plain", " ")
    ending = lambda k: F.array_join(F.slice(parts, k, F.size(parts)), " ")
    endings = plain.select(*group_cols, "_plain").distinct().select(
        *group_cols, "_plain", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), ending)).alias("_ending"))
    keys = endings.join(known, [*group_cols, "_ending"], "left_semi").groupBy(*group_cols, "_plain").agg(
        F.min_by("_ending", F.length("_ending")).alias("team_key"))
    return plain.join(keys, [*group_cols, "_plain"]).drop("_plain")
