SELECT id AS raw_id, title AS raw_title,
  CASE WHEN t_vote_average IS NULL THEN 'vote_average' WHEN t_vote_count IS NULL THEN 'vote_count'
       WHEN t_id IS NULL THEN 'id' ELSE 'release_date' END AS reason,
  CASE WHEN t_vote_average IS NULL THEN vote_average WHEN t_vote_count IS NULL THEN vote_count
       WHEN t_id IS NULL THEN id ELSE release_date END AS raw_value
FROM typed_movies
WHERE t_vote_average IS NULL OR t_vote_count IS NULL OR t_id IS NULL OR t_release_date IS NULL
