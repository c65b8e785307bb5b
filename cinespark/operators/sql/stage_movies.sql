SELECT * FROM movies_raw
