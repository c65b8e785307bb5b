"""Streaming jobs over a folder of input tables, run until the available input is processed.

Each job takes an optional ``base`` folder for its tables and checkpoints; rerunning
with the same ``base`` resumes from the checkpoint, so new input files are processed
once and old ones are not processed again. The returned DataFrame is the job's final
table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators import ratings as rt
from cinespark.plans.common import output_path
from cinespark.sources import tables
from cinespark.streaming import movies as ms
from cinespark.streaming import ratings as rs
from cinespark.streaming.feeds import read_batches


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's table of rating events as a stream."""
    return rs.event_stream(spark, tables.table_path(folder, "rating_updates"))


def rating_stream_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Kept feed events appended to a clean events table, each event id once."""
    base = output_path(spark, "rating_stream_ingest", base)
    rs.ingest(feed(spark, folder), f"{base}/events", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/events")


def rating_stream_movie_stats(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running count and mean of kept feed events per movie."""
    base = output_path(spark, "rating_stream_movie_stats", base)
    rs.movie_stats(feed(spark, folder), f"{base}/movie_stats", f"{base}/_checkpoint")
    return rs.read_movie_stats(spark, f"{base}/movie_stats")


def rating_stream_daily_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Per movie and UTC day of rating: counted events and their mean; late events to a side table."""
    base = output_path(spark, "rating_stream_daily_counts", base)
    rs.daily_counts(feed(spark, folder), f"{base}/daily", f"{base}/late", f"{base}/closed", f"{base}/_checkpoint")
    return rs.read_daily_counts(spark, f"{base}/daily")


def rating_stream_upsert(spark: SparkSession, folder: str, base: str | None = None,
                         ratings_folder: str | None = None) -> DataFrame:
    """Current ratings seeded from the dump's latest ratings, then merged with the feed."""
    base = output_path(spark, "rating_stream_upsert", base)
    dump = tables.ratings_raw(spark, ratings_folder or folder)
    current = rt.dump_as_current(rt.latest_ratings(dump))
    rs.upsert(feed(spark, folder), current, f"{base}/start", f"{base}/events", f"{base}/_checkpoint")
    return rs.read_current(spark, f"{base}/start", f"{base}/events")


def movie_files_stream_clean(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Arriving catalog files cleaned row by row; dropped rows to a quarantine table."""
    base = output_path(spark, "movie_files_stream_clean", base)
    raw = ms.catalog_file_stream(spark, tables.table_path(folder, "movies_raw"))
    ms.clean_stream(raw, f"{base}/clean", f"{base}/rejected", f"{base}/_checkpoint")
    return read_batches(spark, f"{base}/clean")
