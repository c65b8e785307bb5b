SELECT userId, movieId, rating, timestamp, ratings_seen FROM (
  SELECT userId, movieId, rating, timestamp,
    count(*) OVER (PARTITION BY userId, movieId)::BIGINT AS ratings_seen,
    row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC) AS rn
  FROM ratings_raw
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
) WHERE rn = 1
