-- The closest artist of each unmatched act. DuckDB's levenshtein counts bytes, so each pair's
-- code points are first renumbered into single bytes.
-- uses: show_catalog, act_artists
WITH pairs AS (
    SELECT missed.act, artist.act AS query_key, artist_id, genres,
        list_distinct(string_split(missed.act || artist.act, '')) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(i::INTEGER + 1) FOR i IN range(len(letters))], '') AS narrow
    FROM (SELECT act FROM show_catalog EXCEPT SELECT act FROM act_artists) AS missed
    JOIN act_artists AS artist
        ON length(artist.act) BETWEEN length(missed.act) - 2 AND length(missed.act) + 2
)
SELECT act, query_key, artist_id, genres,
    levenshtein(translate(act, wide, narrow), translate(query_key, wide, narrow))::INTEGER
        AS distance,
    count(*) OVER (PARTITION BY act) AS n_candidates
FROM pairs
WHERE distance <= least(2, length(act) / 4)
QUALIFY row_number() OVER (PARTITION BY act ORDER BY distance, query_key) = 1
