-- Each artist's runs of shows without a break of over 14 days.
-- uses: show_catalog, act_artists
WITH places AS (
    SELECT venue_id, radians(lat) AS y, radians(lon) AS x
    FROM venues WHERE abs(lat) <= 90 AND abs(lon) <= 180
), moves AS (
    SELECT act, show_date, venue_id, city,
        coalesce(show_date - lag(show_date) OVER tour > 14, true) AS starts_leg,
        2 * 6371 * asin(sqrt(
            sin((y - lag(y) OVER tour) / 2) ** 2
            + cos(y) * cos(lag(y) OVER tour) * sin((x - lag(x) OVER tour) / 2) ** 2)) AS step
    FROM show_catalog SEMI JOIN act_artists USING (act) LEFT JOIN places USING (venue_id)
    WINDOW tour AS (PARTITION BY act ORDER BY show_date, venue_id)
), stops AS (
    SELECT *,
        count_if(starts_leg) OVER (PARTITION BY act ORDER BY show_date, venue_id)::INTEGER AS leg
    FROM moves
)
SELECT act, leg, min(show_date) AS first_date, max(show_date) AS last_date, count(*) AS n_shows,
    count(DISTINCT city) AS n_cities, coalesce(sum(step) FILTER (NOT starts_leg), 0) AS km
FROM stops
GROUP BY act, leg
