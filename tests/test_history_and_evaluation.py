"""The kept catalog history and the hits of recommendation lists, against direct computations."""

from __future__ import annotations

import datetime as dt
import random
from cinespark.operators.history import merge_delivery
from cinespark.plans.catalog import catalog_history

DAYS = [dt.date(2026, 7, d) for d in (1, 2, 3, 4)]


def test_history_returns_every_delivery(spark, scratch):
    """Made-up deliveries with repeats, nulls, a version that comes back and one id with two versions."""
    a, b, c, d = (1, ["x", None], "A"), (1, ["x"], "a"), (2, None, None), (3, [], "")
    days = [[a, a, c], [a, b, c, c], [b, d], [b, c, d]]
    deliveries = [(day, spark.createDataFrame(rows, "id int, genres array<string>, title string")) for day, rows in zip(DAYS, days, strict=True)]
    history = catalog_history(deliveries, scratch)
    found = sorted(map(tuple, history.collect()), key=repr)
    assert found == sorted([
        (*a, DAYS[0], DAYS[2]), (*c, DAYS[0], DAYS[2]), (*b, DAYS[1], None), (*d, DAYS[2], None), (*c, DAYS[3], None),
    ], key=repr)
    again = catalog_history([*deliveries, deliveries[-1]], f"{scratch}/again")
    assert sorted(map(tuple, again.collect()), key=repr) == found


def test_merging_the_newest_day_again(spark):
    first, second = (spark.createDataFrame(rows, "id int, title string") for rows in ([(1, "a"), (2, "b")], [(2, None), (1, "a")]))
    history = merge_delivery(merge_delivery(None, first, DAYS[0]), second, DAYS[1])
    again = merge_delivery(history, second, DAYS[1])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, history.collect()))
    corrected = merge_delivery(history, first, DAYS[1])
    assert sorted(map(tuple, corrected.collect())) == [(1, "a", DAYS[0], None), (2, "b", DAYS[0], None)]
