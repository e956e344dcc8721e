-- Genres and related artists, matched regardless of case and exactly.
-- uses: clean_act_names, artist_top_hits, related_names
SELECT capture_id, card_pos, name, artist_id, genres,
    CASE WHEN is_match THEN if(len(related) >= 5, related[1:5], []) END AS rel_artists,
    CASE WHEN artist_name = name THEN genres END AS genres_exact,
    CASE WHEN artist_name = name THEN coalesce(related, []) END AS rel_artists_all
FROM clean_act_names
LEFT JOIN artist_top_hits ON is_match AND query_key = lower(name)
LEFT JOIN related_names USING (artist_id)
