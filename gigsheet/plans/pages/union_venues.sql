-- The shows on pages of all layouts.
-- uses: page_shows
SELECT page_id, card_pos, captured_at, layout, venue, name, openers, date, doors, cost, location
FROM page_shows
