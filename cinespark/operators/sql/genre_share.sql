SELECT genre, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT unnest(genres) AS genre FROM clean_movies)
GROUP BY genre
