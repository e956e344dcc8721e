-- The 100 earliest searched events of each state.
-- uses: ticket_events_search
SELECT state_code,
    row_number() OVER (PARTITION BY state_code ORDER BY start_ts, event_id)::INTEGER - 1 AS row_idx,
    * EXCLUDE (state_code, start_ts)
FROM ticket_events_search
QUALIFY row_idx < 100
