SELECT movieId, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating
FROM latest_ratings
GROUP BY movieId
