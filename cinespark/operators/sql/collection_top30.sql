SELECT row_number() OVER (ORDER BY counts DESC, belongs_to_collection)::INTEGER AS rank, belongs_to_collection, counts
FROM (
  SELECT belongs_to_collection, count(*)::BIGINT AS counts
  FROM clean_movies WHERE belongs_to_collection IS NOT NULL
  GROUP BY belongs_to_collection
)
ORDER BY rank
LIMIT 30
