-- The distinct artists of each filter's liked acts.
-- uses: act_artists
SELECT DISTINCT filter_id, city, artist_id
FROM (SELECT filter_id, city, unnest(liked_acts) AS typed FROM saved_filters)
JOIN act_artists ON act = lower(regexp_replace(typed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
WHERE artist_id IS NOT NULL
