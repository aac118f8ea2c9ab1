-- uses: daily_returns, moving_averages, rolling_volatility
SELECT *
FROM (
    SELECT bar.*, ret, sma_20, ema_20, volatility
    FROM dedup_bars bar
    JOIN daily_returns USING (symbol, date)
    JOIN moving_averages USING (symbol, date)
    JOIN rolling_volatility USING (symbol, date)
)
WHERE COLUMNS(*) IS NOT NULL
