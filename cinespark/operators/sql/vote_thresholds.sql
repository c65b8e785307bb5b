SELECT count(*)::BIGINT AS movies, avg(vote_average) AS mean_vote_average,
       quantile_cont(vote_count, 0.9)::DOUBLE AS vote_count_q90
FROM clean_movies
