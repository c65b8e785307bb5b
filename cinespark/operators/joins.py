"""Joins against keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_by_key(rows: DataFrame, per_key: DataFrame, keys: list[str], total: int | Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table of one row per key whose ``rows_of_key`` counts the key's rows.

    A key with more than one in HOT_SHARE of ``total`` rows is hot. There are at most
    HOT_SHARE of those, so they are sent to every task, and their many rows stay where they
    are; the others are shuffled as usual. Keys are never null in ``per_key``.
    """
    hot = F.col("rows_of_key") * HOT_SHARE > total
    many = F.broadcast(per_key.where(hot).drop("rows_of_key").withColumn("_hot", F.lit(True)))
    few = per_key.where(~hot).drop("rows_of_key")
    marked = rows.join(many, keys, "left")
    added = [c for c in few.columns if c not in keys]
    rest = marked.where(F.col("_hot").isNull()).drop("_hot", *added).join(few, keys, how)
    return marked.where("_hot").select(rest.columns).unionByName(rest)
