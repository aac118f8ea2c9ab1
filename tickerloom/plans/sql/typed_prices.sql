-- Raw price rows with a real date or null, and null for non-finite prices.
SELECT symbol,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
            THEN try_cast(date AS DATE) END AS date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       volume, source_rank, ingest_seq, loaded_at
FROM stock_prices
