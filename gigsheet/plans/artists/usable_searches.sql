-- The distinct searches whose body is valid JSON with a list of hits.
SELECT DISTINCT lower(query_text) AS query_key, response_id, captured_at,
    json_transform(
        hits, '[{"id":"VARCHAR","name":"VARCHAR","genres":["VARCHAR"],"popularity":"INTEGER"}]'
    ) AS items
FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.artists.items') AS hits FROM artist_search)
WHERE json_type(hits) = 'ARRAY'
