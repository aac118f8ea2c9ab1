-- uses: shingle_overlaps
WITH RECURSIVE links AS (SELECT * FROM shingle_overlaps WHERE 100 * n_shared >= 85 * n_united),
reached AS (
    SELECT one, other FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one),
classes AS (SELECT one AS doc_id, min(other) AS smallest FROM reached GROUP BY ALL),
sizes AS (SELECT one AS doc_id, n_shared FROM links WHERE one = other)
SELECT doc_id, coalesce(n_shared, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes USING (doc_id)
