-- Music events by state, genre and month, with all subtotals.
-- uses: music_events
SELECT grouping(s, g, m)::INTEGER AS level,
    coalesce(s, 'all') AS state_code, coalesce(g, 'all') AS genre, coalesce(m, 'all') AS month,
    count(*) AS n_events, count(low_price) AS n_priced,
    min(low_price) AS min_low, avg(low_price) AS avg_low, max(high_price) AS max_high
FROM (
    SELECT coalesce(state_code, 'unknown') AS s, coalesce(genre, 'unknown') AS g,
        strftime(date, '%Y-%m') AS m, low_price, high_price
    FROM music_events
)
GROUP BY CUBE (s, g, m)
HAVING count(*) > 0
