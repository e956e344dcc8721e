-- The shows on grid pages.
-- uses: page_shows
SELECT page_id, card_pos, venue, name, openers, date, doors, cost, ticket_url
FROM page_shows
WHERE layout = 'grid'
