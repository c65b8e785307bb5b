SELECT userId, movieId, rating FROM ratings_raw WHERE userId = 1
