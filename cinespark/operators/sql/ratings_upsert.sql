WITH cand AS (
  SELECT userId, movieId, rating, to_timestamp(timestamp) AS rated_at, 'dump' AS source, NULL::BIGINT AS event_id, 0 AS pri
  FROM latest_ratings
  UNION ALL
  SELECT DISTINCT userId, movieId, rating, rated_at, 'update' AS source, event_id, 1 AS pri
  FROM rating_updates
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)
SELECT userId, movieId, rating, rated_at, source, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY rated_at DESC NULLS LAST, pri DESC, event_id DESC NULLS LAST) AS rn
  FROM cand
) WHERE rn = 1
