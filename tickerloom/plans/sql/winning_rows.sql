-- uses: typed_prices
SELECT * EXCLUDE (loaded_at)
FROM typed_prices
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY source_rank, ingest_seq, open, high, low, close, volume
) = 1
