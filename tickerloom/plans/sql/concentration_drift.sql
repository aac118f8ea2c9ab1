-- uses: positions, dedup_bars
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n_kept FROM positions WHERE weight > 1e-9
), priced AS (
    SELECT portfolio_id, symbol, weight, date, close
    FROM kept JOIN dedup_bars USING (symbol)
    WHERE close > 0
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n_kept
), valued AS (
    SELECT *, weight * close / first_value(close) OVER (PARTITION BY portfolio_id, symbol ORDER BY date) AS worth
    FROM priced
    QUALIFY date = max(date) OVER (PARTITION BY portfolio_id, last_day(date))
)
SELECT portfolio_id, date, sum(worth * worth) / sum(worth) ** 2 AS hhi, max(worth) / sum(worth) AS max_share
FROM valued
GROUP BY ALL
