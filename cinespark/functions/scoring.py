"""Scoring expressions shared by the ranking and rating jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid star values of a rating: half steps from 0.5 to 5.0.
HALF_STEPS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_rating(v, r, m, c) -> Column:
    """Vote-weighted score v/(v+m)*R + m/(v+m)*C: shrinks an item's mean R toward C.

    ``v`` is the item's vote count, ``m`` the vote threshold; null when v + m = 0.
    """
    v, r, m, c = (_col(x) for x in (v, r, m, c))
    v = v.cast("double")
    total = v + m
    return F.when(total != 0, v / total * r + m / total * c)


def is_half_step(c) -> Column:
    """True when the rating is one of the ten valid half steps (false for null and NaN)."""
    return F.coalesce(_col(c).isin(HALF_STEPS), F.lit(False))


def clip(c, low: float, high: float) -> Column:
    """Clamp a numeric column into [low, high]."""
    return F.least(F.greatest(_col(c), F.lit(low)), F.lit(high))
