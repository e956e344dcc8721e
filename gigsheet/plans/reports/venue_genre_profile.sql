-- Each venue's five most frequent genres.
-- uses: show_catalog, act_artists
WITH tagged AS (
    SELECT venue_id, price, total, unnest(list_distinct(genres)) AS genre
    FROM (SELECT *, count(*) OVER (PARTITION BY venue_id) AS total FROM show_catalog)
    JOIN act_artists USING (act)
)
SELECT venue_id,
    row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, genre)::INTEGER AS rank,
    genre, count(*) AS n_shows, count(*) / total AS share, median(price) AS median_price
FROM tagged
GROUP BY venue_id, total, genre
QUALIFY rank <= 5
