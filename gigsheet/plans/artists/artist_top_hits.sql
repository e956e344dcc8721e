-- The first hit of each name's latest usable search.
-- uses: usable_searches
SELECT query_key, response_id, items[1].id AS artist_id, items[1].name AS artist_name,
    items[1].genres AS genres, items[1].popularity AS popularity,
    coalesce(query_key <> '' AND query_key = lower(items[1].name), false) AS is_match
FROM usable_searches
QUALIFY response_id = max(response_id) OVER (PARTITION BY query_key)
