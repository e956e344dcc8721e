-- Each version that differs from the one before it.
-- uses: event_versions
SELECT newer.event_id, newer.response_id, older.response_id AS prev_response_id,
    [field FOR field IN [
        if(newer.date IS DISTINCT FROM older.date, 'date', NULL),
        if(newer.status IS DISTINCT FROM older.status, 'status', NULL),
        if(newer.venue IS DISTINCT FROM older.venue, 'venue', NULL),
        if(newer.low_price IS DISTINCT FROM older.low_price, 'low_price', NULL),
        if(newer.high_price IS DISTINCT FROM older.high_price, 'high_price', NULL)
    ] IF field IS NOT NULL] AS changed,
    newer.status,
    (newer.date - older.date)::INTEGER AS days_moved,
    newer.low_price - older.low_price AS low_price_change
FROM event_versions AS newer
ASOF JOIN event_versions AS older
    ON newer.event_id = older.event_id AND newer.response_id > older.response_id
WHERE len(changed) > 0
