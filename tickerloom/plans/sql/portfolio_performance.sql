-- uses: shared_returns
WITH grown AS (
    SELECT portfolio_id, date, sum(weight * ret) AS portfolio_return,
           product(1 + portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY date) AS growth
    FROM shared_returns
    GROUP BY portfolio_id, date
)
SELECT *, growth / greatest(1, max(growth) OVER (PARTITION BY portfolio_id ORDER BY date)) - 1 AS drawdown FROM grown
