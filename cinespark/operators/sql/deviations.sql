SELECT userId, movieId, deviation, sqrt(sum(deviation * deviation) OVER (PARTITION BY userId)) AS length FROM (
  SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS deviation FROM latest_ratings
)
