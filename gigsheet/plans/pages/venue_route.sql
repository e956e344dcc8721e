-- Every distinct page with its venue and why it can or cannot be read.
SELECT DISTINCT page_id, url, venue_id, venue, layout,
    CASE
        WHEN venue_id IS NULL THEN 'unknown_url'
        WHEN layout NOT IN ('feed', 'listview', 'schedule', 'grid', 'tiered')
            THEN 'unsupported_layout'
        WHEN coalesce(html, '') = '' THEN 'no_html'
        ELSE 'ok'
    END AS status
FROM listing_pages LEFT JOIN venues USING (url)
