"""Jobs that write: staging, publishing, the daily refresh; approximate reports; plan shapes."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

from pyspark.sql import functions as F
from cinespark.operators import ranking
from cinespark.operators.cleaning import clean_movies
from cinespark.plans import catalog
from cinespark.plans.common import movies
from cinespark.sources import tables
from cinespark.sources.files import csv_scan, csv_sink


def test_csv_keeps_quotes_commas_newlines(spark, scratch):
    # Made-up awkward text for the test.
    rows = [('a "b" c, d', "line1\nline2", "back\\slash", "  edge  "), ("", None, "é ✓ 😀", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    csv_sink(df, f"{scratch}/t")
    back = csv_scan(spark, f"{scratch}/t", ["a", "b", "c", "d"]).collect()
    # An empty text may come back as null; everything else must be equal.
    def norm(r):
        return tuple(None if v == "" else v for v in r)

    assert Counter(map(norm, back)) == Counter(map(norm, rows))


def test_stage_keeps_every_row_and_column(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    staged = catalog.stage_movies(spark, folder, f"{scratch}/staged")
    raw = tables.movies_raw(spark, folder)
    assert staged.columns == raw.columns and staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0


def test_approx_vote_threshold_bounds(spark, data_root):
    clean = movies(spark, f"{data_root}/sf0.01")
    exact = ranking.vote_thresholds(clean).first()
    approx = ranking.approx_vote_thresholds(clean).first()
    n, q = approx.movies, approx.vote_count_q90
    assert n == exact.movies and abs(approx.mean_vote_average - exact.mean_vote_average) <= 1e-9 * abs(exact.mean_vote_average)
    counts = clean.agg(
        F.sum((F.col("vote_count") < q).cast("int")).alias("below"),
        F.sum((F.col("vote_count") > q).cast("int")).alias("above"),
        F.sum((F.col("vote_count") == q).cast("int")).alias("tied"),
    ).first()
    assert counts.tied >= 1
    assert abs(counts.below - 0.9 * n) <= 0.001 * n + counts.tied
    assert abs(counts.above - 0.1 * n) <= 0.001 * n + counts.tied


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    text = out.getvalue()
    assert "Physical Plan" in text
    return text
