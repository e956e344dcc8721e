-- Each filter's ten best local shows by artists that its liked artists link to.
-- uses: liked_artists, artist_links, show_catalog, act_artists
WITH scored AS (
    SELECT filter_id, venue_id, act, show_date, dst AS artist_id, count(*)::INTEGER AS score
    FROM show_catalog AS listed
    JOIN act_artists AS artist USING (act)
    JOIN artist_links ON dst = artist.artist_id
    JOIN liked_artists AS liked ON liked.artist_id = src AND liked.city = listed.city
    GROUP BY ALL
)
SELECT filter_id,
    row_number() OVER (
        PARTITION BY filter_id ORDER BY score DESC, show_date, venue_id, act)::INTEGER AS rank,
    venue_id, act, show_date, score
FROM scored ANTI JOIN liked_artists USING (filter_id, artist_id)
QUALIFY rank <= 10
