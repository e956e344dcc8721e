-- The cards that lack no required field, shaped like scraped rows and priced.
-- uses: ticket_page_prices
SELECT card.page_id AS capture_id, card_pos, venue_id, captured_at, name AS name_text,
    openers AS openers_text, date AS date_text, doors, location, ticket_url,
    if(layout = 'grid', price_text, cost) AS cost_text
FROM extracted_cards AS card
LEFT JOIN ticket_page_prices ON url = ticket_url AND url LIKE '%dice%'
WHERE missing = []
