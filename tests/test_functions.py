"""Hand-made cases for the column expressions and small operators, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinespark.functions.casts import parse_date, to_float, to_int, to_long
from cinespark.functions.literals import collection_name, genre_names, parse_string_list, tagline_tokens
from cinespark.operators import ranking
from cinespark.operators.cleaning import clean_movies, rejected_movies
from cinespark.sources.tables import MOVIES_RAW_COLUMNS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_casts(spark):
    assert one_col(spark, ["7.7", "Released", " 8.0 ", "NaN", "Infinity", None], to_float) == [7.7, None, 8.0, None, None, None]
    assert one_col(spark, ["5415.0", "92.9", "1997-08-20", "NaN", "-3.7", "\t12\n"], to_int) == [5415, 92, None, None, -3, 12]
    edges = ["92.9999999", "-0.99999999999999999999", ".5", "1.5e3", "\u00a07\u00a0", "99999999999", "1e99", "+"]
    assert one_col(spark, edges, to_int) == [92, 0, 0, 1500, 7, None, None, None]
    assert one_col(spark, ["9007199254740993.9", "99999999999"], to_long) == [9007199254740993, 99999999999]
    got = one_col(spark, ["1995-10-30", "1995", "1995-02-30", "/x.jpg", " 2001-02-03 ", "2001-02-03 junk"], parse_date)
    assert [d.isoformat() if d else None for d in got] == ["1995-10-30", "1995-01-01", None, None, "2001-02-03", None]


def test_python_literals(spark):
    genres = ["[{'id': 1, 'name': 'Science Fiction'}]", "[]", "junk", None, "{'id': 1, 'name': 'Drama'}",
              "[{'id': 2, 'name': \"Kid's Film\"}, {'id': 3, 'name': 'Caf\\xe9 Noir'}]"]
    assert one_col(spark, genres, genre_names) == [
        ["Science_Fiction"], [], [], [], [], ["Kid's_Film", "Café_Noir"]]
    odd = ["[{'id': 1, 'name': 'A'}] junk", "[{'id': 1, 'name': 'A'}], []", "[{'id': 1, 'name': None}, {'id': 2, 'name': 'B'}]"]
    assert one_col(spark, odd, genre_names) == [[], [], ["B"]]
    assert one_col(spark, ["{'id': 1, 'name': 'A'} junk", "{'name': 'A'}, {'name': 'B'}"], collection_name) == [None, None]
    colls = ["{'id': 1, 'name': \"Kid's Saga\", 'poster_path': None}", "{'id': 1, 'name': 'a: None, b', 'p': None}",
             "0.065736", "{'id': 1", None, "{'id': 5, 'name': 'Always\\xa0Again', 'backdrop_path': None}"]
    assert one_col(spark, colls, collection_name) == ["Kid's Saga", "a: None, b", None, None, None, "Always Again"]
    assert one_col(spark, ["Don't move.", "a  b", None, ""], tagline_tokens) == [["Don_t", "move."], ["a", "", "b"], [], [""]]
    assert one_col(spark, ["['Drama', 'Science_Fiction']", "[]"], parse_string_list) == [["Drama", "Science_Fiction"], []]


def raw_movie(**values):
    row = {c: None for c in MOVIES_RAW_COLUMNS}
    row.update({"adult": "False", "id": "1", "title": "T", "vote_average": "5.0", "vote_count": "10.0",
                "release_date": "2000-01-01", "genres": "[]"})
    row.update(values)
    return tuple(row[c] for c in MOVIES_RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MOVIES_RAW_COLUMNS))


def test_required_columns_drop_rows_in_check_order(spark):
    rows = [raw_movie(id="1"), raw_movie(id="2", vote_average=None), raw_movie(id="3", vote_count="x"),
            raw_movie(id="x4"), raw_movie(id="5", release_date="1995-02-30"), raw_movie(id="6", title=None),
            raw_movie(id="7", vote_average="NaN", vote_count=None)]
    raw = raw_frame(spark, rows)
    assert sorted(r.id for r in clean_movies(raw).collect()) == [1, 6]
    rejected = {r.raw_id: (r.reason, r.raw_value) for r in rejected_movies(raw).collect()}
    assert rejected == {"2": ("vote_average", None), "3": ("vote_count", "x"), "x4": ("id", "x4"),
                        "5": ("release_date", "1995-02-30"), "7": ("vote_average", "NaN")}


def movies_frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, title string, vote_average double, vote_count int, "
                                       "genres array<string>, tagline string, belongs_to_collection string")


def test_ranking_example(spark):
    rows = [(i, f"m{i}", avg, cnt, [], None, None) for i, (cnt, avg) in enumerate(
        [(10, 5.0), (20, 6.0), (30, 7.0), (40, 8.0), (100, 9.0)], start=1)]
    movies = movies_frame(spark, rows)
    stats = ranking.vote_thresholds(movies).first()
    assert stats.movies == 5 and stats.mean_vote_average == 7.0 and stats.vote_count_q90 == 76.0
    ranked = ranking.rank_movies(movies).collect()
    assert [(r.id, round(r.score, 6)) for r in ranked] == [(5, 8.136364)]


def test_ranking_all_zero_counts_keeps_rows_with_null_score(spark):
    movies = movies_frame(spark, [(1, "a", 5.0, 0, [], None, None), (2, "b", 6.0, 0, [], None, None)])
    assert [(r.id, r.score) for r in ranking.rank_movies(movies).collect()] == [(1, None), (2, None)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [(i, f"m{i % 3}", float(i % 9), i * 3, ["A"] if i % 2 else ["B", "A"], "x y", None) for i in range(60)]
    movies = movies_frame(spark, rows).repartition(partitions)
    got = [(r.id, round(r.score, 9)) for r in ranking.rank_movies(movies).collect()]
    base = [(r.id, round(r.score, 9)) for r in ranking.rank_movies(movies_frame(spark, rows).coalesce(1)).collect()]
    assert got == base
