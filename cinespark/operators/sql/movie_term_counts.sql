SELECT position, id, term, count(*)::BIGINT AS count
FROM (SELECT position, id, unnest(regexp_extract_all(lower(replace(feature_text, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
GROUP BY position, id, term
