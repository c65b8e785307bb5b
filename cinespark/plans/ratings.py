"""Rating jobs over a folder holding ``ratings_raw``, ``rating_updates`` and ``rating_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators import cleaning, ranking
from cinespark.operators.co_rating import similar_by_ratings, similar_users
from cinespark.operators import evaluation
from cinespark.operators import ratings as rt
from cinespark.operators import recommend as rec
from cinespark.plans.common import movies, output_path, triples, write_table
from cinespark.sources import tables
from cinespark.sources.files import parquet_sink, stage_dataset
from cinespark.streaming.ratings import kept_events

# The user looked up by default, as the notebook does.
DEFAULT_USER = 1


def stage_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw ratings copied unchanged into a staging Parquet table (userId kept)."""
    return stage_dataset(tables.ratings_raw(spark, folder), output_path(spark, "staged_ratings", out))


def clean_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed ratings without the timestamp, written as a table."""
    return write_table(cleaning.clean_ratings(tables.ratings_raw(spark, folder)), spark, "clean_ratings", out)


def rating_triples(spark: SparkSession, folder: str) -> DataFrame:
    """The validated (userId, movieId, rating) training rows."""
    return triples(spark, folder)


def rejected_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ratings unusable for the model, with the reason, written to a quarantine table."""
    return write_table(cleaning.rejected_ratings(tables.ratings_raw(spark, folder)), spark, "rejected_ratings", out)


def user_ratings(spark: SparkSession, folder: str, user: int = DEFAULT_USER) -> DataFrame:
    """All clean ratings of one user."""
    return rt.user_ratings(cleaning.clean_ratings(tables.ratings_raw(spark, folder)), user)


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid rating per user and movie, with how many valid rows it had."""
    return rt.latest_ratings(tables.ratings_raw(spark, folder))


def ratings_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current ratings after merging the update feed, written as a table."""
    merged = rt.ratings_upsert(tables.ratings_raw(spark, folder), tables.rating_updates(spark, folder))
    return write_table(merged, spark, "current_ratings", out)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: users with a current rating and their mean rating."""
    return rt.movie_rating_stats(rt.latest_ratings(tables.ratings_raw(spark, folder)))


def rank_movies_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The vote-weighted ranking over users' current ratings."""
    return ranking.rank_by_rating_stats(movie_rating_stats(spark, folder))


def rating_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its reproducible cross-validation fold."""
    return rec.rating_folds(triples(spark, folder))


def rating_bias_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted global, movie and user biases as rows."""
    return rec.bias_table(rec.fit_biases(triples(spark, folder)))


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-only estimates for every rating request."""
    model = rec.fit_biases(triples(spark, folder))
    return rec.baseline_predictions(tables.rating_requests(spark, folder), model)


def rating_errors(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of the bias-only estimates on requests with a true rating."""
    return rec.rating_errors(baseline_predictions(spark, folder))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Factor-model estimates for every rating request."""
    model = rec.fit_rating_model(triples(spark, folder))
    return rec.predict_ratings(model, tables.rating_requests(spark, folder))


def cross_validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Four-fold cross-validation of the factor model: RMSE and MAE per fold, mean and std."""
    return rec.cross_validate(triples(spark, folder))


def recommend_top10(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's ten best unrated movies by the factor model, written as a table."""
    tr = triples(spark, folder)
    model = rec.fit_rating_model(tr)
    return write_table(rec.recommend_top_k(model, tr, 10), spark, "recommendations", out)


def user_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean current rating per genre, to describe their taste."""
    return rt.user_genre_profile(rt.latest_ratings(tables.ratings_raw(spark, folder)), movies(spark, folder))


def similar_movies_by_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's ten most alike by its users' ratings, also where texts say little."""
    return similar_by_ratings(rt.latest_ratings(tables.ratings_raw(spark, folder)))


def refresh_recommendations(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """New rating events to new recommendation lists: merge, refit, save, check and publish.

    Below ``base`` it replaces current_ratings, model, model_errors (the saved model's rmse and
    mae on the requests whose true rating is known) and recommendations, the returned table.
    """
    base = output_path(spark, "refresh_recommendations", base)
    merged = rt.ratings_upsert(tables.ratings_raw(spark, folder), tables.rating_updates(spark, folder))
    current = parquet_sink(merged, f"{base}/current_ratings").select("userId", "movieId", "rating")
    rec.save_model(rec.fit_rating_model(current), f"{base}/model")
    model = rec.load_model(spark, f"{base}/model")
    parquet_sink(rec.rating_errors(rec.predict_ratings(model, tables.rating_requests(spark, folder))), f"{base}/model_errors")
    return parquet_sink(rec.recommend_from_catalog(model, current, movies(spark, folder)), f"{base}/recommendations")


def weekly_model_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model of the rating dump foresees each later week's events, to know when to refit."""
    model = rec.fit_rating_model(triples(spark, folder))
    return rec.weekly_errors(model, kept_events(tables.rating_updates(spark, folder)))


def recommend_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten most alike by their current ratings, to form taste groups."""
    return similar_users(rt.latest_ratings(tables.ratings_raw(spark, folder)))


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with what was known beforehand about its user and movie, to train other models."""
    return evaluation.rating_features(cleaning.valid_ratings(tables.ratings_raw(spark, folder)))


def recommendation_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Whether users' later ratings fall on their recommended movies more than on merely popular ones."""
    rated = triples(spark, folder).select("userId", "movieId").distinct()
    stats = movie_rating_stats(spark, folder)
    later = rt.ratings_upsert(tables.ratings_raw(spark, folder), tables.rating_updates(spark, folder))
    later = later.select("userId", "movieId", "rating").join(stats, "movieId", "left_semi")
    return evaluation.list_hits(later, rated, recommend_top10(spark, folder), stats)
