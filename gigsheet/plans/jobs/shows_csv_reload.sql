-- The enriched scraped shows as a CSV export gives them back.
-- uses: cleaned_scrapes, enrich_shows
SELECT row_number() OVER (ORDER BY capture_id, card_pos) - 1 AS row_idx, capture_id, card_pos,
    nullif(scrape.name, '') AS name, nullif(openers, '') AS openers, nullif(cost_text, '') AS cost,
    clean_cost, clean_date, genres, rel_artists
FROM cleaned_scrapes AS scrape JOIN enrich_shows USING (capture_id, card_pos)
