-- uses: typed_prices
WITH bars AS (
    SELECT * FROM typed_prices
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date, source_rank ORDER BY ingest_seq, open, high, low, close, volume
    ) = 1
)
SELECT symbol, count(a.source_rank + b.source_rank) AS n_both,
       count(*) FILTER (b.source_rank IS NULL) AS n_only_a, count(*) FILTER (a.source_rank IS NULL) AS n_only_b,
       count(a.close - b.close) AS n_compared, count(*) FILTER (a.close <> b.close) AS n_differ,
       avg(abs(a.close - b.close)) AS mean_abs_diff, max(abs(a.close - b.close)) AS max_abs_diff
FROM (SELECT * FROM bars WHERE source_rank = 0) a
FULL JOIN (SELECT * FROM bars WHERE source_rank = 1) b USING (symbol, date)
GROUP BY symbol
