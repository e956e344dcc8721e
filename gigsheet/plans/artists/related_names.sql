-- Each artist's related names, closest first.
-- uses: artist_related_edges
SELECT artist_id, list(related_name ORDER BY position) AS related
FROM artist_related_edges
GROUP BY artist_id
