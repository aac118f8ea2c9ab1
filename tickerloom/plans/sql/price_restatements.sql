-- uses: typed_prices
SELECT *, lag(ingest_seq) OVER loads AS previous_seq, lag(close) OVER loads AS previous_close
FROM (
    SELECT symbol, source_rank, date, ingest_seq, min(close) AS close
    FROM typed_prices
    WHERE date IS NOT NULL AND close IS NOT NULL
    GROUP BY ALL
)
WINDOW loads AS (PARTITION BY symbol, source_rank, date ORDER BY ingest_seq)
QUALIFY close <> previous_close
