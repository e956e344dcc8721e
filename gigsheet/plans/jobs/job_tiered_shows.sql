-- The tiered shows on sale, with tiers and exactly matched artists.
-- uses: page_shows
SELECT page_id, card_pos, row_number() OVER (ORDER BY page_id, card_pos) - 1 AS row_idx,
    venue, name, date, cost, location, advanced_cost, dayof_cost,
    genres_exact AS genres, rel_artists_all AS rel_artists
FROM page_shows
WHERE layout = 'tiered' AND cost IS NOT NULL
