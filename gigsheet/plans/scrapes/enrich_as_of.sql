-- The first hit of the last usable search made by the time of the scrape.
-- uses: known_scrapes, clean_act_names, usable_searches
SELECT capture_id, card_pos, name, response_id,
    CASE WHEN name <> '' AND lower(items[1].name) = query_key THEN items[1].id END AS artist_id,
    CASE WHEN name <> '' AND lower(items[1].name) = query_key THEN items[1].genres END AS genres
FROM clean_act_names
JOIN known_scrapes AS scrape USING (capture_id, card_pos)
LEFT JOIN usable_searches AS answer
    ON query_key = lower(name) AND answer.captured_at <= scrape.captured_at
QUALIFY row_number() OVER (
    PARTITION BY capture_id, card_pos ORDER BY answer.captured_at DESC, response_id DESC) = 1
