SELECT 'genre_counts' AS report, genre AS item, count(*)::BIGINT AS count, NULL::DOUBLE AS value
FROM (SELECT unnest(genres) AS genre FROM clean_movies) GROUP BY genre
UNION ALL
SELECT 'genre_share', genre, count(*)::BIGINT, count(*) / sum(count(*)) OVER ()
FROM (SELECT unnest(genres) AS genre FROM clean_movies) GROUP BY genre
UNION ALL
SELECT 'keyword_top30', keyword, count, NULL FROM (
  SELECT keyword, count(*)::BIGINT AS count
  FROM (SELECT unnest(string_split(tagline, ' ')) AS keyword FROM clean_movies WHERE tagline IS NOT NULL)
  GROUP BY keyword ORDER BY count DESC, keyword LIMIT 30)
UNION ALL
SELECT 'collection_top30', belongs_to_collection, counts, NULL FROM (
  SELECT belongs_to_collection, count(*)::BIGINT AS counts FROM clean_movies
  WHERE belongs_to_collection IS NOT NULL GROUP BY 1 ORDER BY counts DESC, belongs_to_collection LIMIT 30)
UNION ALL
SELECT 'movies_per_year', CAST(year(release_date) AS VARCHAR), count(*)::BIGINT, NULL FROM clean_movies GROUP BY year(release_date)
