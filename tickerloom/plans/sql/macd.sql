-- uses: exponential_averages
WITH gaps AS (
    SELECT symbol, date, close, max(ema) FILTER (span = 12) - max(ema) FILTER (span = 26) AS macd
    FROM exponential_averages
    GROUP BY ALL
), so_far AS (
    SELECT *, list(macd) FILTER (macd IS NOT NULL) OVER (PARTITION BY symbol ORDER BY date) AS past FROM gaps
)
SELECT * EXCLUDE (past), list_reduce(past, lambda e, x: 0.8 * e + 0.2 * x) AS macd_signal FROM so_far
