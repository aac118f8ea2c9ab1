-- uses: training_matrix
WITH ranked AS (
    SELECT date, feature, (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS return_rank
    FROM training_matrix UNPIVOT (value FOR feature IN (sma_20, ema_20, volatility, sma_50, rsi, macd, macd_signal))
    WHERE next_return IS NOT NULL
    WINDOW by_value AS (PARTITION BY date, feature ORDER BY round(value, 8)),
           by_return AS (PARTITION BY date, feature ORDER BY round(next_return, 8))
)
SELECT date, feature, count(*) AS n_symbols, nullif(corr(value_rank, return_rank), 'NaN') AS rank_corr
FROM ranked
GROUP BY ALL
