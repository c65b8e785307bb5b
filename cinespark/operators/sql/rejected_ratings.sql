SELECT userId, movieId, rating, timestamp,
  CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' ELSE 'off_scale' END AS reason
FROM ratings_raw
WHERE NOT coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)
