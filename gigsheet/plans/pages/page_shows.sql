-- The complete cards, cleaned and enriched by the same rules as scraped rows.
-- uses: complete_cards AS scraped_shows, cleaned_scrapes, enrich_shows
SELECT capture_id AS page_id, date_text AS date, cost_text AS cost, cleaned.*,
    artist_id, genres, rel_artists, genres_exact, rel_artists_all
FROM cleaned_scrapes AS cleaned JOIN enrich_shows USING (capture_id, card_pos)
