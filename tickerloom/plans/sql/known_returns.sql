-- uses: daily_returns
SELECT symbol, date, ret FROM daily_returns WHERE ret IS NOT NULL
