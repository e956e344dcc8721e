-- One typed row per event of each distinct response.
WITH responses AS (
    SELECT response_id, captured_at,
        json_extract(try_cast(body AS JSON), '$._embedded.events[*]') AS listed
    FROM (SELECT DISTINCT * FROM ticket_responses)
), entries AS (
    SELECT *, generate_subscripts(listed, 1)::INTEGER - 1 AS event_pos, unnest(listed) AS e
    FROM responses
)
SELECT response_id, event_pos, captured_at,
    e ->> '$.id' AS event_id,
    e ->> '$.name' AS name,
    try_strptime(e ->> '$.dates.start.localDate', '%Y-%m-%d')::DATE AS date,
    try_strptime(e ->> '$.dates.start.dateTime', '%Y-%m-%dT%H:%M:%SZ') AS start_ts,
    e ->> '$.dates.status.code' AS status,
    e ->> '$.classifications[0].segment.name' AS segment,
    e ->> '$.classifications[0].genre.name' AS genre,
    try_cast(e ->> '$.priceRanges[0].min' AS DOUBLE) AS low_price,
    try_cast(e ->> '$.priceRanges[0].max' AS DOUBLE) AS high_price,
    e ->> '$._embedded.venues[0].name' AS venue,
    e ->> '$._embedded.venues[0].city.name' AS city,
    e ->> '$._embedded.venues[0].state.name' AS state,
    e ->> '$._embedded.venues[0].state.stateCode' AS state_code,
    e ->> '$._embedded.venues[0].country.countryCode' AS country_code,
    e ->> '$._embedded.venues[0].address.line1' AS address,
    try_cast(e ->> '$._embedded.venues[0].location.latitude' AS DOUBLE) AS lat,
    try_cast(e ->> '$._embedded.venues[0].location.longitude' AS DOUBLE) AS lon
FROM entries
