-- Pairs of genres that at least three artists share.
-- uses: artist_dimension_merge
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS n_genre
    FROM (SELECT artist_id, unnest(list_distinct(genres)) AS genre FROM artist_dimension_merge)
)
SELECT a.genre, b.genre AS other_genre, count(*) AS n_both, a.n_genre,
    count(*) / a.n_genre AS confidence,
    count(*) / a.n_genre / (b.n_genre / (SELECT count(DISTINCT artist_id) FROM tags)) AS lift
FROM tags AS a JOIN tags AS b ON a.artist_id = b.artist_id AND a.genre <> b.genre
GROUP BY a.genre, b.genre, a.n_genre, b.n_genre
HAVING n_both >= 3
