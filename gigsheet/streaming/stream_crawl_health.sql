-- Cards and their faults per capture day and layout.
-- uses: cleaned_scrapes
SELECT captured_at::DATE AS day, layout, count(*) AS n_cards,
    count(*) FILTER (loaded_at > captured_at + INTERVAL 24 HOURS) AS n_late,
    count(*) - count(act) AS n_unnamed,
    count(*) - count(clean_date) AS n_undated,
    count(*) - count(price) AS n_unpriced
FROM cleaned_scrapes
GROUP BY ALL
