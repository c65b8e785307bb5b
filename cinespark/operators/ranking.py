"""Vote-weighted ranking of movies.

The catalog statistics (mean vote average C and the 0.9 vote-count quantile m) are one
global aggregate with map-side partial aggregation; the ranking reads them as a scalar
subquery, which Spark evaluates once and inlines as a literal, so the scoring itself is
a narrow filter-and-project followed by one range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.scoring import weighted_rating
from cinespark.operators.basic import quantile_filter, sort_by, top_k
from cinespark.operators.joins import join_by_key

QUANTILE = 0.9
# Relative rank accuracy of the approximate quantile is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 100_000


def vote_thresholds(movies: DataFrame, q: float = QUANTILE) -> DataFrame:
    """One row: movies, mean_vote_average (C) and vote_count_q90 (m, exact, interpolated)."""
    return movies.agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("vote_average").cast("double").alias("mean_vote_average"),
        F.percentile(F.col("vote_count"), F.lit(q)).cast("double").alias("vote_count_q90"),
    )


def approx_vote_thresholds(movies: DataFrame, q: float = QUANTILE, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`vote_thresholds` with the quantile from a mergeable sketch (bounded memory)."""
    return movies.agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("vote_average").cast("double").alias("mean_vote_average"),
        F.percentile_approx(F.col("vote_count"), F.lit(q), F.lit(accuracy)).cast("double").alias("vote_count_q90"),
    )


def _order(score: str = "score", key: str = "id", extra: tuple = ("title",)):
    return [F.col(score).desc_nulls_last(), F.col(key).asc()] + [F.col(c).asc_nulls_first() for c in extra]


def scored_movies(movies: DataFrame, q: float = QUANTILE) -> DataFrame:
    """Movies with vote_count >= m and their vote-weighted score, in no order.

    C and m come from all rows before filtering; repeated rows are scored separately. Both
    are read from one row of statistics, so the catalog is scanned once for them.
    """
    both = vote_thresholds(movies, q).select(F.struct("vote_count_q90", "mean_vote_average").alias("both")).scalar()
    m, c = both["vote_count_q90"], both["mean_vote_average"]
    return quantile_filter(movies, "vote_count", q, m).select(
        "id", "title", weighted_rating("vote_count", "vote_average", m, c).alias("score"))


def rank_movies(movies: DataFrame, q: float = QUANTILE) -> DataFrame:
    """:func:`scored_movies`, best first."""
    return sort_by(scored_movies(movies, q), "score", ["id", "title"])


def top_ranked_movies(movies: DataFrame, k: int = 5, q: float = QUANTILE) -> DataFrame:
    """The first ``k`` rows of :func:`rank_movies`, numbered from 1."""
    return top_k(rank_movies(movies, q), "score", k, ["id", "title"])


def rank_movies_per_genre(links: DataFrame, k: int = 10, q: float = QUANTILE) -> DataFrame:
    """The ``k`` best movies of each genre, scored with the genre's own C and m.

    ``links`` has one row per (movie row, genre): genre, id, title, vote_average,
    vote_count. The per-genre statistics are a grouped aggregate with partial
    aggregation; those of frequent genres are sent to every task, so their links stay where
    they are. The ``row_number() <= k`` filter lets Spark keep only ``k`` rows per genre in
    each task before the shuffle, so no genre lands whole in one task.
    """
    stats = links.groupBy("genre").agg(
        F.avg("vote_average").cast("double").alias("c_g"),
        F.percentile(F.col("vote_count"), F.lit(q)).cast("double").alias("m_g"),
        F.count(F.lit(1)).alias("rows_of_key"),
    )
    scored = (
        join_by_key(links, stats, ["genre"], links.agg(F.count(F.lit(1)).alias("n")).scalar())
        .where(F.col("vote_count") >= F.col("m_g"))
        .select("genre", "id", "title", weighted_rating("vote_count", "vote_average", "m_g", "c_g").alias("score"))
    )
    w = Window.partitionBy("genre").orderBy(*_order())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "id", "title", "score")
    )


def rank_by_rating_stats(stats: DataFrame, q: float = QUANTILE) -> DataFrame:
    """The vote-weighted ranking over per-movie rating statistics (movieId, ratings, mean_rating)."""
    glob = stats.agg(
        F.avg("mean_rating").cast("double").alias("c"),
        F.percentile(F.col("ratings"), F.lit(q)).cast("double").alias("m"),
    )
    m = glob.select("m").scalar()
    c = glob.select("c").scalar()
    return (
        stats.where(F.col("ratings") >= m)
        .select("movieId", "ratings", "mean_rating", weighted_rating("ratings", "mean_rating", m, c).alias("score"))
        .orderBy(F.col("score").desc_nulls_last(), F.col("movieId").asc())
    )
