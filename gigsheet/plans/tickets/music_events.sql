-- The dated music events that have not been cancelled.
-- uses: ticket_event_catalog
SELECT *
FROM ticket_event_catalog
WHERE segment = 'Music' AND date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
