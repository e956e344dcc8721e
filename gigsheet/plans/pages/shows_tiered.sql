-- The shows on tiered pages.
-- uses: page_shows
SELECT page_id, card_pos, venue, name, date, cost, location
FROM page_shows
WHERE layout = 'tiered'
