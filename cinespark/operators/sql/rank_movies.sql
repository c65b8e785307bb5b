SELECT id, title,
  CASE WHEN vote_count + s.m <> 0
       THEN vote_count / (vote_count + s.m) * vote_average + s.m / (vote_count + s.m) * s.c END AS score
FROM clean_movies,
     (SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.9)::DOUBLE AS m FROM clean_movies) s
WHERE vote_count >= s.m
