-- Indie or alternative area shows for at most $25 that are not on a Tuesday.
-- uses: cleaned_scrapes, enrich_shows
SELECT capture_id, card_pos, venue, scrape.name, clean_date, weekday, clean_cost, genres
FROM cleaned_scrapes AS scrape JOIN enrich_shows USING (capture_id, card_pos)
WHERE layout IN ('feed', 'listview', 'schedule', 'grid')
    AND clean_cost <= 25
    AND weekday IS DISTINCT FROM 'Tue'
    AND regexp_matches(array_to_string(genres, ' '), 'indie|alt|alternative')
