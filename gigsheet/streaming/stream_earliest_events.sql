-- Every state's 100 earliest music events from 24 October 2022 to 24 October 2023.
-- uses: ticket_event_catalog
SELECT state_code,
    row_number() OVER (PARTITION BY state_code ORDER BY start_ts, event_id)::INTEGER - 1 AS row_idx,
    event_id, name, start_ts, venue, low_price
FROM ticket_event_catalog
WHERE segment = 'Music' AND country_code = 'US' AND state_code IS NOT NULL
    AND start_ts BETWEEN TIMESTAMP '2022-10-24' AND TIMESTAMP '2023-10-24'
QUALIFY row_idx < 100
