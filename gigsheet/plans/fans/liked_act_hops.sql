-- The artists up to three top-five steps from each filter's liked artists.
-- uses: liked_artists, artist_related_edges
WITH RECURSIVE walks AS (
    SELECT filter_id, artist_id, 0 AS hops, artist_id AS via_artist_id FROM liked_artists
    UNION
    SELECT filter_id, related_id, hops + 1, via_artist_id
    FROM walks JOIN artist_related_edges USING (artist_id)
    WHERE hops < 3 AND position <= 5 AND related_id IS NOT NULL
)
SELECT *
FROM walks ANTI JOIN liked_artists USING (filter_id, artist_id)
QUALIFY row_number() OVER (PARTITION BY filter_id, artist_id ORDER BY hops, via_artist_id) = 1
