-- Runs of sightings with one price.
-- uses: sightings
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY venue_id, act, show_date ORDER BY capture_id)
        - row_number() OVER (PARTITION BY venue_id, act, show_date, price ORDER BY capture_id)
            AS run
    FROM sightings
), periods AS (
    SELECT venue_id, act, show_date, price, run, min(capture_id) AS first_id,
        arg_min(captured_at, capture_id) AS valid_from, count(*) AS n_sightings
    FROM runs
    GROUP BY ALL
)
SELECT venue_id, act, show_date, (row_number() OVER in_order)::INTEGER AS version, price,
    valid_from, lead(valid_from) OVER in_order AS valid_to, n_sightings
FROM periods
WINDOW in_order AS (PARTITION BY venue_id, act, show_date ORDER BY first_id)
