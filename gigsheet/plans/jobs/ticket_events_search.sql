-- Music in DC and NC from 24 October 2022 to 24 October 2023.
-- uses: event_versions
SELECT event_id, state_code, start_ts, name, date, genre, low_price, high_price,
    venue, city, state, address, lat, lon
FROM (FROM event_versions QUALIFY response_id = max(response_id) OVER (PARTITION BY event_id))
WHERE segment = 'Music' AND country_code = 'US' AND state_code IN ('DC', 'NC')
    AND start_ts BETWEEN TIMESTAMP '2022-10-24' AND TIMESTAMP '2023-10-24'
