-- uses: document_words
WITH placed AS (
    SELECT doc_id, len(lowered) AS n_words, generate_subscripts(lowered, 1) AS place, unnest(lowered) AS word
    FROM document_words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles)
SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared, a.size + b.size - count(*) AS n_united
FROM sized a JOIN sized b USING (shingle) GROUP BY one, other, a.size, b.size
