-- Cheap tiered indie shows on a Friday.
-- uses: filter_max_price, enrich_shows
SELECT capture_id, card_pos, venue, cheap.name, cheap.date[5:8] AS month, cheap.date[1:3] AS day,
    advance_price, genres_exact AS genres
FROM filter_max_price AS cheap JOIN enrich_shows USING (capture_id, card_pos)
WHERE cheap.date LIKE 'Fri%' AND strpos(array_to_string(genres_exact, ' '), 'indie') > 1
