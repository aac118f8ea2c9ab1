-- uses: exponential_averages
SELECT symbol, date, close,
       if(count(close) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS sma_20,
       if(count(close) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS sma_50,
       ema AS ema_20
FROM exponential_averages
WHERE span = 20
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
