SELECT keyword, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(tagline, ' ')) AS keyword FROM clean_movies WHERE tagline IS NOT NULL)
GROUP BY keyword
