-- The date in the year that the capture time suggests.
-- uses: known_scrapes, clean_show_dates
WITH resolved AS (
    SELECT *, list_min([
        candidate FOR candidate IN [
            make_date(year(captured_at) + shift, month(clean_date), day(clean_date))
            FOR shift IN [-1, 0, 1]]
        IF candidate >= captured_at::DATE - 30]) AS show_date
    FROM known_scrapes JOIN clean_show_dates USING (capture_id, card_pos)
    WHERE clean_date IS NOT NULL
)
SELECT capture_id, card_pos, clean_date, show_date,
    (show_date - captured_at::DATE)::INTEGER AS days_ahead,
    show_date <> clean_date AS year_changed,
    coalesce(lower(weekday[1:2]) = lower(dayname(show_date)[1:2]), false) AS weekday_agrees
FROM resolved
