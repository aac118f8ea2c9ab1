-- uses: preprocess_prices
WITH moves AS (
    SELECT *, close - lag(close) OVER days AS move,
           list_reduce(list(close) OVER days, lambda e, x: e + 2 / 13 * (x - e))
           - list_reduce(list(close) OVER days, lambda e, x: e + 2 / 27 * (x - e)) AS gap
    FROM preprocess_prices
    WINDOW days AS (PARTITION BY symbol ORDER BY date)
)
SELECT * EXCLUDE (move, gap), avg(close) OVER (days ROWS 49 PRECEDING) AS sma_50,
       100 * sum(greatest(move, 0)) OVER (days ROWS 13 PRECEDING)
       / nullif(sum(abs(move)) OVER (days ROWS 13 PRECEDING), 0) AS rsi,
       gap AS macd, list_reduce(list(gap) OVER days, lambda e, x: 0.8 * e + 0.2 * x) AS macd_signal
FROM moves
WINDOW days AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER days >= 50 AND rsi IS NOT NULL
