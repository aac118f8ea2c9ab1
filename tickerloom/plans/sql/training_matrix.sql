-- uses: feature_table
SELECT symbol, date, sma_20, ema_20, volatility, sma_50, rsi, macd, macd_signal, close AS label,
       lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close,
       next_close / nullif(close, 0) - 1 AS next_return
FROM feature_table
