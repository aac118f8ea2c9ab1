-- uses: document_words
WITH RECURSIVE placed AS (
    SELECT doc_id, len(lowered) AS n_words, generate_subscripts(lowered, 1) AS place, unnest(lowered) AS word
    FROM document_words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other, common.n = greatest(a.n, b.n) AS same
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 90 * (a.n + b.n - common.n)),
reached AS (SELECT one, other FROM links UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE one = doc_id), doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id AND other <> doc_id) AS n_links,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND same), doc_id) AS representative_id
FROM documents LEFT JOIN sizes USING (doc_id)
