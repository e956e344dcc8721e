-- Answers per source, day and outcome.
WITH answers AS (
    SELECT 'artist_search' AS source, '$.artists.items' AS path, response_id, captured_at, body
    FROM artist_search
    UNION SELECT 'artist_related', '$.artists', response_id, captured_at, body FROM artist_related
    UNION SELECT 'ticket_responses', '$._embedded.events', response_id, captured_at, body
    FROM ticket_responses
), classified AS (
    SELECT *, try_cast(body AS JSON) AS parsed, json_array_length(parsed, path) AS n,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(parsed, '$.error') <> 'NULL' THEN 'error'
            WHEN coalesce(n, 0) = 0 THEN 'empty'
            ELSE 'ok'
        END AS outcome
    FROM answers
)
SELECT source, captured_at::DATE AS day, outcome, count(*) AS n_responses,
    sum(if(outcome = 'ok', n, 0))::BIGINT AS n_items
FROM classified
GROUP BY ALL
