-- Readable venues, ranked by the new shows expected since their last listing.
-- The stored scrapes need their full name, as page_shows puts the pages' cards in their place.
-- uses: page_shows
WITH listings AS (
    SELECT venue_id, name, date, captured_at::DATE AS day FROM page_shows
    UNION ALL
    SELECT venue_id, name_text, date_text, captured_at::DATE FROM main.scraped_shows
), announced AS (
    SELECT venue_id, min(day) AS since, max(day) AS until,
        min(min(day)) OVER (PARTITION BY venue_id) AS first_day
    FROM listings
    WHERE name IS NOT NULL AND date IS NOT NULL
    GROUP BY venue_id, name, date
), rated AS (
    SELECT venue_id, url, first_day, max(until) AS last_day,
        count(*) FILTER (since > first_day) AS n_new
    FROM venues LEFT JOIN announced USING (venue_id)
    WHERE layout IN ('feed', 'listview', 'schedule', 'grid', 'tiered')
    GROUP BY venue_id, url, first_day
), expected AS (
    SELECT *, n_new * (greatest(
        (SELECT max(captured_at) FROM listing_pages),
        (SELECT max(captured_at) FROM main.scraped_shows)
    )::DATE - last_day) // nullif(last_day - first_day, 0) AS expected_new
    FROM rated
)
SELECT venue_id, row_number() OVER (ORDER BY expected_new DESC NULLS FIRST, venue_id) AS rank,
    url, first_day, last_day, n_new, expected_new
FROM expected
