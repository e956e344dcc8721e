-- The lookups that shows on sale need and that have no capture.
-- uses: page_shows, artist_top_hits
WITH on_sale AS (
    FROM page_shows WHERE layout <> 'tiered' OR cost IS NOT NULL
), answered AS (
    SELECT artist_id FROM artist_related
    WHERE json_type(try_cast(body AS JSON), '$.artists') = 'ARRAY'
), needs AS (
    SELECT 'ticket_page' AS kind, ticket_url AS lookup_key, page_id FROM on_sale
    WHERE ticket_url LIKE '%dice%' AND ticket_url NOT IN (SELECT url FROM ticket_pages)
    UNION ALL
    SELECT 'artist_search', lower(name), page_id FROM on_sale
    WHERE name <> '' AND lower(name) NOT IN (SELECT query_key FROM artist_top_hits)
    UNION ALL
    SELECT 'artist_related', artist_id, page_id FROM on_sale ANTI JOIN answered USING (artist_id)
    WHERE artist_id IS NOT NULL
)
SELECT kind, lookup_key, count(*) AS n_shows, max(page_id) AS last_page_id
FROM needs
GROUP BY ALL
