"""Dense, ordered row numbering without moving all rows into one task.

``row_number()`` over an unpartitioned window sends every row to a single task.
Instead the rows are range-partitioned and sorted by Spark, each row takes its
per-partition ordinal from ``monotonically_increasing_id`` (partition index in the
upper bits, ordinal in the lower 33 bits), and a table with one row per partition
supplies the running offsets. That table's size is bounded by the partition count,
so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.session import cut_lineage

_LOW_BITS = 33


def with_positions(df: DataFrame, order, name: str = "position") -> DataFrame:
    """``df`` plus a dense 1-based ``name`` column following ``order`` (a list of sort columns)."""
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Materialized once (a reliable checkpoint) so that the per-partition counts and the
    # rows come from the same sort, also after an executor loss.
    tagged = cut_lineage(tagged)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )


def dense_index(ids: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct value of ``col`` to a dense 0-based int ``name`` (value order)."""
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct()
    indexed = with_positions(distinct, [F.col(col).asc()], "_pos")
    return indexed.select(col, (F.col("_pos") - 1).cast("int").alias(name))
