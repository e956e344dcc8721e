-- The area and tiered shows on each of the five ready-made lists.
-- uses: job_area_shows, job_tiered_shows
WITH tiered AS (
    SELECT *, try_cast(regexp_extract(
        replace(advanced_cost, '$', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'
    ) AS DOUBLE) AS price, strpos(array_to_string(genres, ' '), 'indie') > 1 AS indie
    FROM job_tiered_shows
), listed AS (
    SELECT *, clean_cost AS price, unnest([
        if(indie, 'area_indie', NULL), if(clean_cost > 20, NULL, 'area_cheap')
    ]) AS list_name
    FROM job_area_shows
    UNION ALL BY NAME
    SELECT *, unnest([
        if(price <= 20, 'tiered_cheap', NULL), if(indie, 'tiered_indie', NULL),
        if(price <= 20 AND indie AND date LIKE 'Fri%', 'tiered_friday_indie', NULL)
    ]) AS list_name
    FROM tiered
)
SELECT list_name, page_id, card_pos, row_idx, venue, name, date, cost, price, genres, rel_artists
FROM listed
WHERE list_name IS NOT NULL
