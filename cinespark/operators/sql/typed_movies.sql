-- Raw catalog rows with the four required columns read as values (null when unreadable).
SELECT *,
  CASE WHEN regexp_full_match(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(regexp_replace(vote_average, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t_vote_average,
  CASE WHEN regexp_full_match(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(vote_count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS t_vote_count,
  CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS t_id,
  CASE WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
       THEN TRY_CAST(regexp_replace(release_date, '^\s+|\s+$', '', 'g') || '-01-01' AS DATE)
       WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(regexp_replace(release_date, '^\s+|\s+$', '', 'g') AS DATE) END AS t_release_date
FROM movies_raw
