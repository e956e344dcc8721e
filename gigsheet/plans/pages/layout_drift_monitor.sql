-- Each page's yield beside that of its venue's three preceding pages.
-- uses: venue_route
WITH yields AS (
    SELECT page_id, page.venue_id, page.layout,
        count(*) FILTER (missing = []) AS n_shows, count(*) FILTER (missing <> []) AS n_rejected
    FROM extracted_cards RIGHT JOIN venue_route AS page USING (page_id)
    WHERE status IN ('ok', 'no_html')
    GROUP BY ALL
)
SELECT *,
    avg(n_shows) OVER (
        PARTITION BY venue_id ORDER BY page_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    coalesce(baseline >= 4 AND n_shows < baseline / 2, false) AS drifted
FROM yields
