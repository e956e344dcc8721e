-- Indie shows with their genre flags.
-- uses: enrich_shows
SELECT capture_id, card_pos, name, genres,
    array_to_string(genres, ' ') LIKE '%indie%' AS indie,
    array_to_string(genres, ' ') LIKE '%alt%' AS alt,
    array_to_string(genres, ' ') LIKE '%alternative%' AS alternative
FROM enrich_shows
WHERE indie
