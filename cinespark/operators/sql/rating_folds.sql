SELECT userId, movieId, rating,
  (('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8))::BIGINT % 4)::INTEGER AS fold
FROM ratings_raw
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
