-- Each show's first card in each capture.
-- uses: cleaned_scrapes
SELECT *, clean_date AS show_date
FROM cleaned_scrapes
WHERE act IS NOT NULL AND clean_date IS NOT NULL
QUALIFY card_pos = min(card_pos) OVER (PARTITION BY capture_id, venue_id, act, clean_date)
