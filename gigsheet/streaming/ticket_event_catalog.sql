-- One row per event, in its last version.
-- uses: event_versions
SELECT event_id, response_id, name, date, start_ts, status, segment, genre, low_price, high_price,
    venue, city, state_code, country_code, lat, lon,
    min(captured_at) OVER same_event AS first_seen,
    count(*) OVER same_event AS n_versions
FROM event_versions
WINDOW same_event AS (PARTITION BY event_id)
QUALIFY response_id = max(response_id) OVER same_event
