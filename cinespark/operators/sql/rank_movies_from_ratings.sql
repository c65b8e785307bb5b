SELECT movieId, ratings, mean_rating,
  ratings / (ratings + s.m) * mean_rating + s.m / (ratings + s.m) * s.c AS score
FROM movie_rating_stats,
     (SELECT avg(mean_rating) AS c, quantile_cont(ratings, 0.9)::DOUBLE AS m FROM movie_rating_stats) s
WHERE ratings >= s.m
