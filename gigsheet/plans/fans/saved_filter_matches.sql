-- Each filter with the shows of its city that pass its tests.
-- uses: show_catalog, act_artists
WITH filters AS (
    SELECT *, [term FOR term IN coalesce(genre_terms, []) IF term <> ''] AS terms FROM saved_filters
), shows AS (
    SELECT *, array_to_string(genres, ' ') AS genre_text, dayname(show_date)[1:3] AS weekday
    FROM show_catalog LEFT JOIN act_artists USING (act)
)
SELECT filter_id, venue_id, act, show_date, name, price
FROM filters JOIN shows USING (city)
WHERE (max_price IS NULL OR price <= max_price OR (price IS NULL AND keep_unpriced))
    AND (len(terms) = 0 OR list_bool_or([contains(genre_text, term) FOR term IN terms]))
    AND (only_weekday IS NULL OR weekday = only_weekday)
    AND (skip_weekday IS NULL OR weekday <> skip_weekday)
