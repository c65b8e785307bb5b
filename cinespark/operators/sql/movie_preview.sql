SELECT row_number() OVER (ORDER BY id, title NULLS FIRST, tagline NULLS FIRST, vote_average NULLS FIRST)::INTEGER AS rank,
       id, title, belongs_to_collection, genres, release_date, tagline, vote_average, vote_count, tagline_tokens
FROM clean_movies
ORDER BY rank
LIMIT 5
