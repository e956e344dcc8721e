-- The shows that differ between successive captures of a venue.
-- uses: sightings
WITH steps AS (
    SELECT venue_id, capture_id, min(captured_at)::DATE AS capture_day,
        lag(capture_id) OVER (PARTITION BY venue_id ORDER BY capture_id) AS prev_capture_id
    FROM sightings
    GROUP BY venue_id, capture_id
), older AS (
    SELECT steps.venue_id, act, show_date, steps.capture_id, price AS old_price, true AS was_listed
    FROM steps JOIN sightings AS s ON s.venue_id = steps.venue_id AND s.capture_id = prev_capture_id
), newer AS (
    SELECT venue_id, act, show_date, capture_id, price AS new_price, true AS is_listed
    FROM sightings
)
SELECT venue_id, act, show_date, capture_id, prev_capture_id,
    CASE
        WHEN was_listed IS NULL THEN 'added'
        WHEN is_listed IS NULL AND show_date >= capture_day THEN 'removed'
        WHEN is_listed AND old_price IS DISTINCT FROM new_price THEN 'repriced'
    END AS change,
    old_price, new_price
FROM older FULL JOIN newer USING (venue_id, act, show_date, capture_id)
JOIN steps USING (venue_id, capture_id)
WHERE prev_capture_id IS NOT NULL AND change IS NOT NULL
