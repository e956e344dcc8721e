-- Why each act has an artist or not.
-- uses: show_catalog, artist_top_hits, usable_searches
WITH acts AS (
    SELECT act, count(*) AS n_shows, count(DISTINCT venue_id) AS n_venues
    FROM show_catalog GROUP BY act
), answers AS (
    SELECT query_key AS act, is_match, items,
        list_position([lower(item.name) FOR item IN items], query_key) AS hit_position
    FROM artist_top_hits JOIN usable_searches USING (query_key, response_id)
)
SELECT act,
    CASE
        WHEN act NOT IN (SELECT lower(query_text) FROM artist_search) THEN 'not_searched'
        WHEN items IS NULL THEN 'search_failed'
        WHEN is_match THEN 'matched'
        WHEN len(items) = 0 THEN 'no_hits'
        WHEN hit_position > 1 THEN 'later_hit'
        ELSE 'other_artist'
    END AS outcome,
    items[1].name AS top_hit, hit_position, n_shows, n_venues
FROM acts LEFT JOIN answers USING (act)
