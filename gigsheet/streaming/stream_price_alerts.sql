-- The events whose latest price is below their highest.
-- uses: event_versions
SELECT event_id, response_id, name, low_price AS current_price,
    max(low_price) OVER same_event AS peak_price, peak_price - low_price AS saving
FROM event_versions
WHERE low_price IS NOT NULL
WINDOW same_event AS (PARTITION BY event_id)
QUALIFY response_id = max(response_id) OVER same_event AND low_price < peak_price
