SELECT userId, movieId, rating FROM ratings_raw
