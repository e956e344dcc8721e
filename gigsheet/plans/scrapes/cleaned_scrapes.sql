-- Scraped rows with all their cleaned columns.
-- uses: known_scrapes, clean_act_names, clean_show_prices, clean_show_dates
SELECT *
FROM known_scrapes
JOIN clean_act_names USING (capture_id, card_pos)
JOIN clean_show_prices USING (capture_id, card_pos)
JOIN clean_show_dates USING (capture_id, card_pos)
