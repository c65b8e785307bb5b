"""General table operators used by the jobs: projection, required columns, statistics, ordering.

All are plain DataFrame expressions: Catalyst pushes the projections and filters into
the scans, statistics are partial aggregates, and ``top_k`` is planned as a per-task
top-k (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values that a selection looks at in one piece, and how closely a sketch places a quantile.
SELECTED_AT_ONCE = 100_000
SKETCH_ACCURACY = 10_000
SKETCH_MARGIN = 0.001


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """The named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """All columns but the named ones (names that do not exist are ignored)."""
    return df.drop(*cols)


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose named columns are all non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def global_mean(df: DataFrame, col: str) -> Column:
    """The plain mean of ``col`` over ``df`` as a scalar-subquery column."""
    return df.agg(F.avg(col).cast("double").alias("mean")).select("mean").scalar()


def _counts_in_order(values: DataFrame) -> list[tuple[float, int]]:
    return [tuple(row) for row in values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).orderBy("v").collect()]


def exact_quantile(df: DataFrame, col: str, q: float = 0.9, at_once: int = SELECTED_AT_ONCE) -> Column:
    """The ``q`` quantile of ``col`` as a literal, linearly interpolated between neighbouring
    order statistics at zero-based position q * (n - 1); null without values.

    The two order statistics are selected by counting ranges of values: while more than
    ``at_once`` rows are in question, a sketch proposes a narrow range around the position and
    one count of the rows below and inside it keeps that range. So no task and not the driver
    ever holds more than ``at_once`` values, however many distinct ones the column has.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    rows, below = values.count(), 0
    if not rows:
        return F.lit(None).cast("double")
    position = q * (rows - 1)
    first, last = math.floor(position), math.ceil(position)
    while rows > at_once:
        shares = [max(0.0, (first - below) / rows - SKETCH_MARGIN), min(1.0, (last - below) / rows + SKETCH_MARGIN)]
        low, high = values.agg(F.percentile_approx("v", shares, SKETCH_ACCURACY)).first()[0]
        if low == high:
            high = math.nextafter(high, math.inf)
        under, inside = values.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v").between(low, high))).first()
        if not below + under <= first <= last < below + under + inside:
            raise RuntimeError(f"the sketch of {col} missed its own quantile")
        values, below = values.where(F.col("v").between(low, high)), below + under
        if inside == rows or values.select("v").distinct().limit(3).count() < 3:
            break
        rows = inside
    wanted, seen = {}, below
    for value, n in _counts_in_order(values):
        wanted |= {at: value for at in (first, last) if seen <= at < seen + n}
        seen += n
    low, high = wanted[first], wanted[last]
    return F.lit(float(low if low == high else (last - position) * low + (position - first) * high))


def quantile_filter(df: DataFrame, col: str, q: float = 0.9, quantile: Column | None = None) -> DataFrame:
    """Rows whose ``col`` is at or above the column's own exact ``q`` quantile.

    ``quantile`` is that value where it is known already.
    """
    return df.where(F.col(col) >= (exact_quantile(df, col, q) if quantile is None else quantile))


def sort_order(col: str, tiebreak: list[str], descending: bool = True) -> list[Column]:
    """Sort columns: ``col`` (nulls last), then each tie-break column ascending (nulls first)."""
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_first() for c in tiebreak]


def sort_by(df: DataFrame, col: str, tiebreak: list[str], descending: bool = True) -> DataFrame:
    """The whole table ordered by ``col``, ties broken by ``tiebreak`` (a range-partitioned sort)."""
    return df.orderBy(*sort_order(col, tiebreak, descending))


def top_k(df: DataFrame, col: str, k: int, tiebreak: list[str], descending: bool = True) -> DataFrame:
    """The ``k`` first rows in :func:`sort_by` order, numbered by ``rank`` from 1."""
    order = sort_order(col, tiebreak, descending)
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns).orderBy("rank")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, numbered by ``rank``: by ``order_by`` ascending (nulls first) when given."""
    if not order_by:
        return df.limit(n)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns).orderBy("rank")
