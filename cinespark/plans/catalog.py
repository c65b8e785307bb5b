"""Catalog jobs over a folder holding ``movies_raw`` (and the other raw tables)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators import catalog as cat
from cinespark.operators import cleaning, ranking, reports
from cinespark.operators.basic import sort_by
from cinespark.operators.history import merge_delivery
from cinespark.plans.common import movies, output_path, write_table
from cinespark.sources import tables
from cinespark.sources.files import parquet_sink, stage_dataset


def stage_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw catalog copied unchanged into a staging Parquet table (all 24 columns)."""
    return stage_dataset(tables.movies_raw(spark, folder), output_path(spark, "staged_movies", out))


def clean_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean catalog, written as a table."""
    return write_table(movies(spark, folder), spark, "clean_movies", out)


def rejected_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalog rows the cleaning drops, written to a quarantine table."""
    return write_table(cleaning.rejected_movies(tables.movies_raw(spark, folder)), spark, "rejected_movies", out)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and cells of each raw table."""
    return cat.table_shapes({name: tables.read_table(spark, folder, name) for name in tables.RAW_TABLES})


def movie_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five clean movies by id, numbered."""
    return cat.movie_preview(movies(spark, folder))


def movie_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more clean rows, with rows and distinct versions."""
    return cat.movie_id_conflicts(movies(spark, folder))


def distinct_clean_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean catalog with one row per movie id, written as a table."""
    return write_table(cat.distinct_clean_movies(movies(spark, folder)), spark, "distinct_clean_movies", out)


def movie_genre_links(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean movie row and listed genre, with its 1-based place."""
    return cat.movie_genre_links(movies(spark, folder))


def vote_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking's statistics: movies, mean vote average and 0.9 vote-count quantile."""
    return ranking.vote_thresholds(movies(spark, folder))


def approx_vote_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking's statistics with the vote-count quantile from a sketch."""
    return ranking.approx_vote_thresholds(movies(spark, folder))


def rank_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The vote-weighted ranking, written as a table and returned best first."""
    ranked = write_table(ranking.scored_movies(movies(spark, folder)), spark, "movies_ranking", out)
    return sort_by(ranked, "score", ["id", "title"])


def top_ranked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The five best movies of the ranking, numbered."""
    return ranking.top_ranked_movies(movies(spark, folder))


def rank_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best movies of each genre, scored with the genre's own statistics."""
    return ranking.rank_movies_per_genre(cat.genre_links_scored(movies(spark, folder)))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each genre over all genre lists, most frequent first."""
    return reports.genre_counts(movies(spark, folder))


def genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of all genre listings."""
    return reports.genre_share(movies(spark, folder))


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each space-separated tagline piece, most frequent first."""
    return reports.keyword_counts(movies(spark, folder))


def keyword_top30(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most frequent tagline pieces, numbered."""
    return reports.keyword_top30(movies(spark, folder))


def approx_keyword_top30(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent tagline pieces with counts from mergeable summaries."""
    return reports.approx_keyword_top30(movies(spark, folder))


def collection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean movies per named collection, largest first."""
    return reports.collection_counts(movies(spark, folder))


def collection_top30(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 largest collections, numbered."""
    return reports.collection_top30(movies(spark, folder))


def movies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean movies per release year, in year order."""
    return reports.movies_per_year(movies(spark, folder))


def catalog_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The five catalog reports, each written as its own table; returns their union."""
    base = output_path(spark, "catalog_reports", out)
    # The clean catalog feeds five reports: cleaned once for this job.
    clean = movies(spark, folder).persist()
    try:
        written = {
            name: write_table(df, spark, name, f"{base}/{name}")
            for name, df in reports.catalog_reports(clean).items()
        }
    finally:
        clean.unpersist()
    return reports.union_reports(written)


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of each genre per release year."""
    return reports.genre_year_counts(movies(spark, folder))


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog vote figures of each movie id beside its users' current ratings."""
    from cinespark.operators import ratings as rt

    stats = rt.movie_rating_stats(rt.latest_ratings(tables.ratings_raw(spark, folder)))
    return cat.movie_rating_summary(cat.distinct_clean_movies(movies(spark, folder)), stats)


def catalog_history(deliveries: list[tuple[dt.date, DataFrame]], base: str, history: DataFrame | None = None) -> DataFrame:
    """Merge deliveries of the clean catalog, oldest first, into ``history`` and keep the result.

    Each merge reads the history as last written and writes the next one to its own folder
    ``<number>-<day>`` below ``base``, so a stopped run leaves the earlier state whole. A daily
    job passes the day's delivery, the history of the run before and a new ``base``. Returns the
    history after the newest delivery: each version of a movie with the days on which it was valid.
    """
    for number, (day, delivery) in enumerate(deliveries, 1):
        history = parquet_sink(merge_delivery(history, delivery, day), f"{base}/{number}-{day}")
    return history
