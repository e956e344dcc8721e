-- The area shows, numbered, enriched and flagged.
-- uses: page_shows
SELECT page_id, card_pos,
    row_number() OVER (
        ORDER BY list_position(['feed', 'listview', 'schedule', 'grid'], layout), page_id, card_pos
    ) - 1 AS row_idx,
    name, openers, date, doors, cost, venue, genres, rel_artists, clean_cost, clean_date, weekday,
    coalesce(array_to_string(genres, ' '), '') LIKE '%indie%' AS indie,
    coalesce(array_to_string(genres, ' '), '') LIKE '%alt%' AS alt,
    coalesce(array_to_string(genres, ' '), '') LIKE '%alternative%' AS alternative
FROM page_shows
WHERE layout <> 'tiered'
