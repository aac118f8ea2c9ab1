-- uses: dedup_bars
SELECT symbol, date, close,
       if(count(close) OVER last_20 = 20, list_stddev_samp(list(close) OVER last_20), NULL) AS volatility
FROM dedup_bars
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
