SELECT id, count(*)::BIGINT AS rows,
  count(DISTINCT (belongs_to_collection, genres, release_date, tagline, title, vote_average, vote_count, tagline_tokens))::BIGINT
    AS versions
FROM clean_movies
GROUP BY id
HAVING count(*) > 1
