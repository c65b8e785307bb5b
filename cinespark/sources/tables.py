"""Input tables: names, declared schemas and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw catalog's 24 columns, in the order of the source CSV header.
MOVIES_RAW_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

MOVIES_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in MOVIES_RAW_COLUMNS])

RATINGS_RAW_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

RATING_UPDATES_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

RATING_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
])

RAW_TABLES = {
    "movies_raw": MOVIES_RAW_SCHEMA,
    "ratings_raw": RATINGS_RAW_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
    "rating_requests": RATING_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its columns in declared order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def movies_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies_raw")


def ratings_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings_raw")


def rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_updates")


def rating_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_requests")
