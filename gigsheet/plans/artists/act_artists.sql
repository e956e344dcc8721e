-- The artist of each act that has one.
-- uses: artist_top_hits
SELECT query_key AS act, artist_id, genres FROM artist_top_hits WHERE is_match
