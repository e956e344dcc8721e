-- One row per matched artist.
-- uses: artist_top_hits, related_names
SELECT artist_id, artist_name AS name, genres, popularity, coalesce(related, []) AS rel_artists
FROM artist_top_hits LEFT JOIN related_names USING (artist_id)
WHERE is_match AND artist_id IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY artist_id)
