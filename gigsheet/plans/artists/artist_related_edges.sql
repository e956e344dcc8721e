-- The entries of each artist's latest usable list of related artists.
WITH answers AS (
    SELECT DISTINCT artist_id, response_id,
        json_extract(try_cast(body AS JSON), '$.artists') AS found
    FROM artist_related
), lists AS (
    SELECT *, json_transform(found, '[{"id":"VARCHAR","name":"VARCHAR"}]') AS items
    FROM answers
    WHERE json_type(found) = 'ARRAY'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY artist_id)
)
SELECT artist_id, generate_subscripts(items, 1)::INTEGER AS position, response_id,
    unnest(items).id AS related_id, unnest(items).name AS related_name
FROM lists
