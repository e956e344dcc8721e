-- The printed date in 2023, and the weekday as printed.
-- uses: known_scrapes
WITH pieces AS (
    SELECT *,
        replace(date_text, ' ', '') AS packed,
        string_split(date_text, if(layout = 'grid', chr(10), ' ')) AS p,
        CASE
            WHEN layout = 'listview' THEN [packed[1:3], right(packed, 3), packed[4:5]]
            WHEN layout = 'tiered' THEN [date_text[1:3], replace(date_text[5:8], ' ', ''), p[-1]]
            WHEN len(p) <> 3 THEN NULL
            WHEN layout = 'feed' THEN p
            WHEN layout = 'schedule' THEN [p[1][1:2], p[2], p[3]]
            WHEN layout = 'grid' THEN [p[1], p[3], p[2]]
        END AS parts
    FROM known_scrapes
), calendar AS (
    SELECT range::DATE AS clean_date, is_spelt_out,
        lower(if(is_spelt_out, monthname(range), monthname(range)[1:3])) AS month_name
    FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY),
        unnest([true, false]) AS styles(is_spelt_out)
)
SELECT capture_id, card_pos, clean_date, parts[1] AS weekday
FROM pieces LEFT JOIN calendar
    ON is_spelt_out = (layout = 'schedule')
    AND month_name = lower(parts[2])
    AND day(clean_date) = try_cast(regexp_extract(parts[3], '^\d\d?$') AS INTEGER)
