"""Streaming jobs: stopped and restarted over arriving files, they end equal to the batch queries."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from cinespark.operators.cleaning import clean_movies, rejected_movies
from cinespark.plans import streams
from cinespark.sources import tables
from tests.compare import rows_of


def split_into(folder_in: str, name: str, folder_out: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival order (the files a feed would deliver)."""
    table = pq.read_table(tables.table_path(folder_in, name))
    os.makedirs(folder_out, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder_out}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def arrive_in_two_runs(tmp, data, name, job, **kw):
    """Run ``job`` over the first half of the files, stop, deliver the rest, run again."""
    staging, folder = f"{tmp}/staging", f"{tmp}/feed"
    feed = tables.table_path(folder, name)
    paths = split_into(data, name, staging, 6)
    os.makedirs(feed)
    for p in paths[:3]:
        os.link(p, f"{feed}/{os.path.basename(p)}")
    job(folder, **kw)
    for p in paths[3:]:
        os.link(p, f"{feed}/{os.path.basename(p)}")
    return job(folder, **kw)


@pytest.fixture(params=["sf0.01", "odd"])
def data(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(params=["UTC", "America/New_York"])
def time_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_catalog_file_stream_equals_batch(spark, data, scratch):
    base = f"{scratch}/out"
    got = arrive_in_two_runs(scratch, data, "movies_raw",
                             lambda feed: streams.movie_files_stream_clean(spark, feed, base))
    raw = tables.movies_raw(spark, data)
    assert rows_of(got.collect()) == rows_of(clean_movies(raw).collect())
    rejected = spark.read.parquet(f"{base}/rejected").drop("batch")
    assert rows_of(rejected.collect()) == rows_of(rejected_movies(raw).collect())


@pytest.mark.parametrize("job", [
    streams.rating_stream_ingest, streams.rating_stream_movie_stats, streams.rating_stream_daily_counts,
    streams.rating_stream_upsert, streams.movie_files_stream_clean,
])
def test_a_folder_of_part_files_equals_one_file_and_none_is_an_error(spark, data_root, scratch, job):
    source, folder = f"{data_root}/sf0.001", f"{scratch}/tables"
    for name in ("rating_updates", "ratings_raw", "movies_raw"):
        split_into(source, name, tables.table_path(folder, name), 3)
    assert rows_of(job(spark, folder).collect()) == rows_of(job(spark, source).collect())
    for name in ("rating_updates", "movies_raw"):
        os.makedirs(tables.table_path(f"{scratch}/empty", name))
    split_into(source, "ratings_raw", tables.table_path(f"{scratch}/empty", "ratings_raw"), 1)
    with pytest.raises(FileNotFoundError):
        job(spark, f"{scratch}/empty")
