-- The shows on pages of all layouts, however the pages arrive.
-- uses: union_venues
SELECT * FROM union_venues
