SELECT year(release_date)::INTEGER AS release_year, genre, count(*)::BIGINT AS movie_counts
FROM (SELECT release_date, unnest(genres) AS genre FROM clean_movies)
GROUP BY 1, 2
