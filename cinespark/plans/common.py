"""Helpers shared by the jobs: output locations and cleaned inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators.cleaning import clean_movies, rating_triples
from cinespark.session import scratch_path
from cinespark.sources import tables
from cinespark.sources.files import parquet_sink


def output_path(spark: SparkSession, name: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for ``name`` below the shared checkpoint folder."""
    return out if out else scratch_path(spark, name)


def write_table(df: DataFrame, spark: SparkSession, name: str, out: str | None) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` (replacing it) and return the written table."""
    return parquet_sink(df, output_path(spark, name, out))


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog of ``folder``'s raw catalog."""
    return clean_movies(tables.movies_raw(spark, folder))


def triples(spark: SparkSession, folder: str) -> DataFrame:
    """The validated (userId, movieId, rating) rows of ``folder``'s rating dump."""
    return rating_triples(tables.ratings_raw(spark, folder))
