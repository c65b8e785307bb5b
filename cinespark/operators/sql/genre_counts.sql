SELECT genre, count(*)::BIGINT AS count
FROM (SELECT unnest(genres) AS genre FROM clean_movies)
GROUP BY genre
