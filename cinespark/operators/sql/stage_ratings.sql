SELECT userId, movieId, rating, timestamp FROM ratings_raw
