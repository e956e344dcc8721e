-- The rows of each venue's newest capture.
-- uses: cleaned_scrapes
SELECT venue_id, card_pos, capture_id, captured_at, name, clean_date, price
FROM cleaned_scrapes
QUALIFY capture_id = max(capture_id) OVER (PARTITION BY venue_id)
