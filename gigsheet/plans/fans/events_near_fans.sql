-- The ten nearest music events within 10 km of each fan.
-- uses: music_events
WITH pairs AS (
    SELECT filter_id, event_id, name, date, low_price,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(f.lat - e.lat) / 2) ** 2
            + cos(radians(e.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - e.lon) / 2) ** 2
        )))::INTEGER AS distance_m
    FROM (FROM saved_filters WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS f
    JOIN (FROM music_events WHERE abs(lat) <= 90 AND abs(lon) <= 180) AS e
        ON e.lat BETWEEN f.lat - 0.1 AND f.lat + 0.1
)
SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY distance_m, date, event_id)::INTEGER AS rank,
    * EXCLUDE (filter_id)
FROM pairs
WHERE distance_m <= 10000
QUALIFY rank <= 10
