SELECT userId, movieId, rating, timestamp,
  count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean,
  count(*) OVER m AS movie_ratings, avg(rating) OVER m AS movie_mean
FROM ratings_raw
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
WINDOW
  u AS (PARTITION BY userId ORDER BY timestamp NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
  m AS (PARTITION BY movieId ORDER BY timestamp NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
