-- Grid cards with the least ticket page fetched within an hour after them.
-- uses: page_shows
SELECT card.page_id, card_pos, name, ticket_url, min(page.page_id) AS ticket_page_id,
    arg_min_null(price_text, page.page_id) AS price_text
FROM extracted_prices AS page JOIN page_shows AS card ON url = ticket_url
WHERE url LIKE '%dice%'
    AND page.captured_at BETWEEN card.captured_at AND card.captured_at + INTERVAL 1 HOUR
GROUP BY ALL
