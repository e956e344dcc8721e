-- Each show's distinct support acts in billing order.
-- uses: show_catalog, act_artists
WITH lineups AS (
    SELECT venue_id, act, show_date,
        replace(replace(lower(openers_text), '✰', ''), 'more info', '') AS bare,
        regexp_split_to_array(regexp_replace(bare, '^(with |w/ )', ''), ',| \+ | / ') AS pieces
    FROM show_catalog
), openers AS (
    SELECT venue_id, act, show_date, min(place) AS place,
        regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS opener
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lineups)
    GROUP BY ALL
)
SELECT venue_id, openers.act, show_date,
    row_number() OVER (PARTITION BY venue_id, openers.act, show_date ORDER BY place)::INTEGER
        AS billing,
    opener, artist_id, genres
FROM openers LEFT JOIN act_artists ON act_artists.act = opener
WHERE opener NOT IN ('', openers.act)
