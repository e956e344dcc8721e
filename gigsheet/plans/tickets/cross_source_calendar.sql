-- Scraped shows and linked ticketed events side by side.
-- uses: show_catalog, music_events, ticket_venue_links
WITH tickets AS (
    SELECT venue_id, lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS act,
        date AS show_date, min(low_price) AS ticket_price, count(*) AS n
    FROM music_events JOIN ticket_venue_links USING (event_id)
    WHERE venue_id IS NOT NULL AND act <> ''
    GROUP BY ALL
)
SELECT venue_id, act, show_date,
    CASE WHEN n IS NULL THEN 'site' WHEN n_sightings IS NULL THEN 'tickets' ELSE 'both' END
        AS source,
    price AS site_price, ticket_price, ticket_price - price AS price_gap, coalesce(n, 0) AS n_events
FROM show_catalog FULL JOIN tickets USING (venue_id, act, show_date)
