-- uses: feature_table
SELECT symbol, date, kind, if(gap > 0, 'up', 'down') AS direction, close
FROM (
    SELECT *, unnest(['sma', 'macd']) AS kind, unnest([sma_20 - sma_50, macd - macd_signal]) AS gap FROM feature_table
)
WHERE abs(gap) > 1e-6
QUALIFY gap * lag(gap) OVER (PARTITION BY symbol, kind ORDER BY date) < 0
