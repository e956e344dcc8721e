-- Each identified event once per response.
-- uses: ticket_events_flatten
SELECT *
FROM ticket_events_flatten
WHERE event_id IS NOT NULL
QUALIFY event_pos = max(event_pos) OVER (PARTITION BY response_id, event_id)
