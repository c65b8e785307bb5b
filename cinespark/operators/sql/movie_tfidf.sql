-- Unit-length TF-IDF weights per document and term. Capital dotted I lower-cases to
-- "i" plus a combining dot (full Unicode case mapping), as in Spark and Python.
WITH tc AS (
  SELECT position, id, term, count(*) AS cnt
  FROM (SELECT position, id, unnest(regexp_extract_all(lower(replace(feature_text, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
  GROUP BY position, id, term
), idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf FROM tc GROUP BY term
), w AS (
  SELECT position, id, term, cnt * idf AS w FROM tc JOIN idf USING (term)
)
SELECT position, id, term, w / sqrt(sum(w * w) OVER (PARTITION BY position)) AS weight FROM w
