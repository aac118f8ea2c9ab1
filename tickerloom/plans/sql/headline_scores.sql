-- uses: usable_headlines
WITH matches AS (
    SELECT headline_id, score
    FROM (SELECT headline_id, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM usable_headlines)
    JOIN lexicon USING (word)
)
SELECT headline_id, symbol, date, received_at, count(score) AS n_matches, coalesce(sum(score), 0) AS points
FROM usable_headlines LEFT JOIN matches USING (headline_id)
GROUP BY ALL
