-- Rounded cosine of every ordered pair of distinct documents sharing a term.
SELECT a.position AS p, b.position AS q, round(sum(a.weight * b.weight), 9) AS cos
FROM movie_tfidf a JOIN movie_tfidf b USING (term)
WHERE a.position <> b.position
GROUP BY a.position, b.position
