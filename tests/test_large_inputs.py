"""Operators whose memory and tasks must not depend on one key, one file or one column's values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinespark.operators.basic import exact_quantile
from cinespark.sources.files import csv_scan, csv_scan_typed


def value_of(spark, column):
    return spark.range(1).select(column.alias("q")).first().q


@pytest.mark.parametrize("q", [0.0, 0.013, 0.5, 0.9, 1.0])
def test_quantile_by_selection_equals_sorting(spark, q):
    rng = np.random.default_rng(5)
    distinct = np.append(rng.lognormal(0, 3, 20_000), [-1e300, 1e300])
    tied = np.append(np.full(9_000, 4.5), rng.normal(4.5, 1, 3_000))
    for values in (distinct, tied):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 50, "x double")
        assert math.isclose(value_of(spark, exact_quantile(df, "x", q, at_once=500)), np.quantile(values, q), rel_tol=1e-12)


def test_quantile_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert value_of(spark, exact_quantile(df, "x", 0.25)) == 1.25
    assert value_of(spark, exact_quantile(df.where("x IS NULL"), "x")) is None


def test_single_file_is_read_by_many_tasks(spark, scratch):
    rows = spark.range(60_000).select("id", (F.col("id") % 10 / 2).alias("rating"), F.lit('a "quoted", name').alias("name"))
    rows.coalesce(1).write.option("header", "true").option("escape", '"').csv(f"{scratch}/export")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = csv_scan(spark, f"{scratch}/export", multi_line=False)
        whole = csv_scan(spark, f"{scratch}/export")
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(whole).count() == whole.exceptAll(split).count() == 0
        typed = csv_scan_typed(spark, f"{scratch}/export", "id bigint, rating double, name string", multi_line=False)
        assert typed.exceptAll(rows).count() == 0 and typed.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
