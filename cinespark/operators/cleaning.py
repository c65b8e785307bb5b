"""Cleaning of the raw catalog and rating dump.

Every step here is a narrow, map-only transformation (no shuffle): casts, checks and
the flattening of Python-literal records run as generated JVM code per row, so the
cleaning scales linearly with the input and parallelizes over its file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.functions.casts import parse_date, to_float, to_int, to_long
from cinespark.functions.literals import collection_name, genre_names, tagline_tokens
from cinespark.functions.scoring import is_half_step
from cinespark.operators.basic import drop_columns, require_not_null

CLEAN_MOVIE_COLUMNS = [
    "belongs_to_collection", "genres", "id", "release_date", "tagline", "title",
    "vote_average", "vote_count", "tagline_tokens",
]

# The required columns of a clean movie, in the order they are checked.
REQUIRED_MOVIE_COLUMNS = ["vote_average", "vote_count", "id", "release_date"]

CLEAN_MOVIES_SCHEMA = (
    "belongs_to_collection string, genres array<string>, id bigint, release_date date, "
    "tagline string, title string, vote_average double, vote_count int, tagline_tokens array<string>"
)


def typed_movies(raw: DataFrame) -> DataFrame:
    """Raw catalog rows with the four required columns cast, plus ``reason``.

    ``reason`` names the first required column whose value is null or unreadable
    (checked in the order vote_average, vote_count, id, release_date), or is null
    when the row is valid. The raw text of each required column is kept as ``raw_<name>``.
    """
    typed = raw.select(
        F.col("belongs_to_collection").alias("raw_belongs_to_collection"),
        F.col("genres").alias("raw_genres"),
        F.col("id").alias("raw_id"),
        F.col("release_date").alias("raw_release_date"),
        F.col("tagline"),
        F.col("title"),
        F.col("vote_average").alias("raw_vote_average"),
        F.col("vote_count").alias("raw_vote_count"),
        to_float("vote_average").alias("vote_average"),
        to_int("vote_count").alias("vote_count"),
        to_long("id").alias("id"),
        parse_date("release_date").alias("release_date"),
    )
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_MOVIE_COLUMNS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return typed.withColumn("reason", reason)


def _flatten(typed: DataFrame) -> DataFrame:
    return typed.select(
        collection_name("raw_belongs_to_collection").alias("belongs_to_collection"),
        genre_names("raw_genres").alias("genres"),
        "id",
        "release_date",
        "tagline",
        "title",
        "vote_average",
        "vote_count",
        tagline_tokens("tagline").alias("tagline_tokens"),
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Typed, validated and flattened catalog rows; repeats and repeated ids are kept.

    Rows whose vote_average, vote_count, id or release_date is null after casting are
    dropped (see :func:`rejected_movies`). Genres become cleaned names, the collection
    record becomes its name, the tagline is kept and also split into tokens.
    """
    return _flatten(require_not_null(typed_movies(raw), REQUIRED_MOVIE_COLUMNS))


def rejected_movies(raw: DataFrame) -> DataFrame:
    """The catalog rows that :func:`clean_movies` drops, with the first failed check."""
    typed = typed_movies(raw).where(F.col("reason").isNotNull())
    raw_value = F.col("raw_vote_average")
    for name in REQUIRED_MOVIE_COLUMNS[1:]:
        raw_value = F.when(F.col("reason") == name, F.col(f"raw_{name}")).otherwise(raw_value)
    return typed.select(
        F.col("raw_id"), F.col("title").alias("raw_title"), F.col("reason"), raw_value.alias("raw_value")
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Ratings typed, with the timestamp dropped and userId kept; nothing is filtered."""
    return drop_columns(raw, ["timestamp"]).select(
        F.col("userId").cast("bigint"), F.col("movieId").cast("bigint"), F.col("rating").cast("double")
    )


def rating_triples(raw: DataFrame) -> DataFrame:
    """The model's training set: (userId, movieId, rating) rows with a valid half-step rating."""
    return clean_ratings(raw.where(is_half_step("rating")))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Valid ratings as :func:`rating_triples` keeps them, with the timestamp kept."""
    return raw.where(is_half_step("rating")).select(
        F.col("userId").cast("bigint"), F.col("movieId").cast("bigint"),
        F.col("rating").cast("double"), F.col("timestamp").cast("bigint"),
    )


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings unusable for the model, with reason 'null', 'nan' or 'off_scale'."""
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null"))
        .when(F.isnan("rating"), F.lit("nan"))
        .otherwise(F.lit("off_scale"))
    )
    return raw.where(~is_half_step("rating")).select(
        "userId", "movieId", "rating", "timestamp", reason.alias("reason")
    )
