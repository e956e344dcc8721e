-- Artists joined by chains of mutual links.
-- uses: artist_links
WITH RECURSIVE mutual AS (
    SELECT src, dst FROM artist_links INTERSECT SELECT dst, src FROM artist_links
), reached(artist_id, start_id) AS (
    SELECT id, id FROM (SELECT unnest([src, dst]) AS id FROM artist_links)
    UNION
    SELECT dst, start_id FROM reached JOIN mutual ON src = artist_id WHERE start_id < dst
)
SELECT *, count(*) OVER (PARTITION BY scene_id) AS scene_size
FROM (SELECT artist_id, min(start_id) AS scene_id FROM reached GROUP BY artist_id)
