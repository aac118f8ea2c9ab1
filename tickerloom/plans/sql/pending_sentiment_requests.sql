-- uses: usable_headlines, verdicts
WITH asked AS (
    SELECT symbol, date, count(*) AS n FROM sentiment_replies GROUP BY ALL
), answered AS (
    SELECT symbol, date, max(replied_at) AS answered_at FROM verdicts GROUP BY ALL
)
SELECT symbol, date, count(*) AS n_headlines, coalesce(n, 0) AS n_replies,
       count(*) FILTER (answered_at IS NULL OR received_at > answered_at) AS n_unseen,
       CASE WHEN n IS NULL THEN 'unasked' WHEN answered_at IS NULL THEN 'failed' ELSE 'outdated' END AS reason
FROM usable_headlines LEFT JOIN asked USING (symbol, date) LEFT JOIN answered USING (symbol, date)
WHERE symbol IS NOT NULL
GROUP BY symbol, date, n, answered_at
HAVING n_unseen > 0
