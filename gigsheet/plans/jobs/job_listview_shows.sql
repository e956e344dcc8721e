-- The listview shows with exactly matched artists.
-- uses: page_shows
SELECT page_id, card_pos, row_number() OVER (ORDER BY page_id, card_pos) - 1 AS row_idx,
    venue, name, openers, date, doors, cost, genres_exact AS genres,
    CASE WHEN rel_artists_all IS NOT NULL THEN rel_artists END AS rel_artists
FROM page_shows
WHERE layout = 'listview'
