-- uses: daily_returns
SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM (
    SELECT symbol, date, close,
           if(count(*) OVER last_14 = 14, avg(greatest(price_change, 0)) OVER last_14, NULL) AS avg_gain,
           if(count(*) OVER last_14 = 14, avg(greatest(-price_change, 0)) OVER last_14, NULL) AS avg_loss
    FROM daily_returns
    WINDOW last_14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
)
