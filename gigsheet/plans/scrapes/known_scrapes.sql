-- The distinct scraped rows of registered venues.
SELECT DISTINCT scraped_shows.*, venue, layout, city, state_code
FROM scraped_shows JOIN venues USING (venue_id)
