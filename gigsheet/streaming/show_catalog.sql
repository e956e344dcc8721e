-- One row per show, as last sighted.
-- uses: sightings
SELECT venue_id, act, show_date, name, openers_text, cost_text, price, city, state_code,
    min(captured_at) OVER same_show AS first_seen,
    max(captured_at) OVER same_show AS last_seen,
    count(*) OVER same_show AS n_sightings
FROM sightings
WINDOW same_show AS (PARTITION BY venue_id, act, show_date)
QUALIFY capture_id = max(capture_id) OVER same_show
