-- The shows on feed pages.
-- uses: page_shows
SELECT page_id, card_pos, venue, name, openers, date, doors, cost
FROM page_shows
WHERE layout = 'feed'
