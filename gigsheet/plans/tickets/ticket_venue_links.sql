-- The nearest registered venue of a like name within 250 m of each event.
-- uses: ticket_event_catalog
WITH pairs AS (
    SELECT event_id, venue_id,
        lower(regexp_replace(e.venue, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS a,
        lower(regexp_replace(v.venue, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS b,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(v.lat - e.lat) / 2) ** 2
            + cos(radians(e.lat)) * cos(radians(v.lat)) * sin(radians(v.lon - e.lon) / 2) ** 2
        )))::INTEGER AS distance_m
    FROM (FROM ticket_event_catalog WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS e
    JOIN (FROM venues WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS v
        ON v.lat BETWEEN e.lat - 0.01 AND e.lat + 0.01
), best AS (
    FROM pairs
    WHERE distance_m <= 250 AND a <> '' AND b <> '' AND (contains(a, b) OR contains(b, a))
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY distance_m, venue_id) = 1
)
SELECT event_id, venue AS ticket_venue, venue_id, distance_m
FROM ticket_event_catalog LEFT JOIN best USING (event_id)
