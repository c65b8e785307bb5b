-- Clean rows numbered in document order, with their feature text.
SELECT row_number() OVER (ORDER BY id, title NULLS FIRST, tagline NULLS FIRST, vote_average NULLS FIRST,
         vote_count NULLS FIRST, release_date NULLS FIRST, belongs_to_collection NULLS FIRST,
         to_json(genres) NULLS FIRST, to_json(tagline_tokens) NULLS FIRST)::BIGINT AS position,
  id, title,
  array_to_string(genres, ' ') || ' ' || array_to_string(tagline_tokens, ' ') AS feature_text
FROM clean_movies
