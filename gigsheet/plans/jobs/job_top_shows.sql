-- Indie or alternative area shows for at most $25 that are not on a Tuesday.
-- uses: job_area_shows
SELECT *
FROM job_area_shows
WHERE clean_cost <= 25 AND weekday IS DISTINCT FROM 'Tue' AND (indie OR alt OR alternative)
