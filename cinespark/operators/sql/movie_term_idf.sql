SELECT term, count(DISTINCT position)::BIGINT AS df,
  ln((1 + (SELECT count(*) FROM documents)) / (1 + count(DISTINCT position))) + 1 AS idf
FROM (SELECT position, unnest(regexp_extract_all(lower(replace(feature_text, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
GROUP BY term
