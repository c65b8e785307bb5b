SELECT 'movies_raw' AS table_name, count(*)::BIGINT AS rows, 24 AS columns, (count(*) * 24)::BIGINT AS cells FROM movies_raw
UNION ALL SELECT 'ratings_raw', count(*)::BIGINT, 4, (count(*) * 4)::BIGINT FROM ratings_raw
UNION ALL SELECT 'rating_updates', count(*)::BIGINT, 6, (count(*) * 6)::BIGINT FROM rating_updates
UNION ALL SELECT 'rating_requests', count(*)::BIGINT, 4, (count(*) * 4)::BIGINT FROM rating_requests
