SELECT year(release_date)::INTEGER AS release_year, count(*)::BIGINT AS movie_counts
FROM clean_movies
GROUP BY 1
