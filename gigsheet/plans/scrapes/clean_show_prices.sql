-- The cost as a number and as two tiers.
-- uses: known_scrapes
WITH sides AS (
    SELECT *,
        CASE
            WHEN strpos(cost_text, '/') > 1 THEN strpos(cost_text, '/')
            WHEN strpos(cost_text, ',') > 1 THEN strpos(cost_text, ',')
        END AS cut,
        regexp_replace(if(cut IS NULL, cost_text, cost_text[:cut - 1]), '[a-zA-Z-]', ' ', 'g') AS l,
        regexp_replace(if(cut IS NULL, cost_text, cost_text[cut + 1:]), '[a-zA-Z:-]', ' ', 'g') AS r
    FROM known_scrapes
), tokens AS (
    SELECT *,
        '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+))[\s\v\x85\pZ]*$' AS number,
        string_split(replace(replace(cost_text, '$', ''), 'From', ''), ' ')[1] AS amount,
        nullif(regexp_extract(l, '[^\s\v\x85\pZ]+'), '') AS advanced_cost,
        nullif(regexp_extract(r, '[^\s\v\x85\pZ]+'), '') AS dayof_cost
    FROM sides
)
SELECT capture_id, card_pos,
    try_cast(regexp_extract(amount, number, 1) AS DOUBLE) AS clean_cost,
    advanced_cost,
    dayof_cost,
    if(layout = 'tiered',
        try_cast(regexp_extract(replace(advanced_cost, '$', ''), number, 1) AS DOUBLE),
        clean_cost) AS price
FROM tokens
