-- The links of the related-artist graph.
-- uses: artist_related_edges
SELECT DISTINCT artist_id AS src, related_id AS dst
FROM artist_related_edges
WHERE related_id <> artist_id
