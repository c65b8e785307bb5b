WITH links AS (
  SELECT id, title, vote_average, vote_count, unnest(genres) AS genre FROM clean_movies
), stats AS (
  SELECT genre, avg(vote_average) AS c, quantile_cont(vote_count, 0.9)::DOUBLE AS m FROM links GROUP BY genre
), scored AS (
  SELECT l.genre, l.id, l.title,
    CASE WHEN l.vote_count + s.m <> 0
         THEN l.vote_count / (l.vote_count + s.m) * l.vote_average + s.m / (l.vote_count + s.m) * s.c END AS score
  FROM links l JOIN stats s USING (genre)
  WHERE l.vote_count >= s.m
)
SELECT genre, rank, id, title, score FROM (
  SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY score DESC NULLS LAST, id, title NULLS FIRST)::INTEGER AS rank,
    id, title, score
  FROM scored
) WHERE rank <= 10
