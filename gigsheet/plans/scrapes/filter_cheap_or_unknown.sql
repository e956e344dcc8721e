-- Area shows for at most $20 or at an unknown price.
-- uses: cleaned_scrapes
SELECT capture_id, card_pos, venue, name, clean_date, cost_text AS cost, clean_cost
FROM cleaned_scrapes
WHERE layout IN ('feed', 'listview', 'schedule', 'grid')
    AND (clean_cost <= 20 OR clean_cost IS NULL)
