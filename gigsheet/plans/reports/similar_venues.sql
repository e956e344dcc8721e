-- Pairs of venues that share at least half of their artists.
-- uses: show_catalog, act_artists
WITH booked AS (
    SELECT venue_id, act, count(*) OVER (PARTITION BY venue_id) AS size
    FROM (SELECT DISTINCT venue_id, act FROM show_catalog SEMI JOIN act_artists USING (act))
    QUALIFY size >= 5
)
SELECT a.venue_id, b.venue_id AS other_venue_id, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM booked AS a JOIN booked AS b ON a.act = b.act AND a.venue_id < b.venue_id
GROUP BY a.venue_id, b.venue_id, a.size, b.size
HAVING jaccard >= 0.5
