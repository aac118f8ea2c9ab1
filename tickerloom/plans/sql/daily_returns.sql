-- uses: dedup_bars
WITH filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS known FROM dedup_bars
)
SELECT symbol, date, close, close - lag(close) OVER days AS price_change,
       known / nullif(lag(known) OVER days, 0) - 1 AS ret
FROM filled
WINDOW days AS (PARTITION BY symbol ORDER BY date)
