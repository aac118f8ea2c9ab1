-- uses: winning_rows, collect_prices
SELECT * EXCLUDE (ingest_seq, fetched),
       CASE WHEN NOT fetched THEN 'kept'
            WHEN bool_and(fetched) OVER (PARTITION BY symbol, date) THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS fetched FROM winning_rows UNION ALL SELECT *, true FROM collect_prices)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY source_rank, fetched, ingest_seq, open, high, low, close, volume
) = 1
