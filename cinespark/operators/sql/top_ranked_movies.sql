SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id, title NULLS FIRST)::INTEGER AS rank, id, title, score
FROM rank_movies
ORDER BY rank
LIMIT 5
