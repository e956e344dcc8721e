-- The scraped rows that make their show a top show. An alert stems from any one of a show's.
-- uses: filter_top_shows, clean_act_names, known_scrapes
SELECT venue_id, act, clean_date AS show_date, top.venue, capture_id, clean_cost
FROM filter_top_shows AS top
JOIN clean_act_names USING (capture_id, card_pos)
JOIN known_scrapes USING (capture_id, card_pos)
WHERE act IS NOT NULL AND clean_date IS NOT NULL
