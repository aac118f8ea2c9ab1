-- uses: shared_returns
WITH cells AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM positions a JOIN positions b USING (portfolio_id)
), estimated AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
           252 * covar_samp(a.ret, b.ret) AS cov
    FROM shared_returns a JOIN shared_returns b USING (portfolio_id, date)
    GROUP BY ALL
)
SELECT portfolio_id, symbol_a, symbol_b, coalesce(n_days, 0) AS n_days, cov
FROM cells LEFT JOIN estimated USING (portfolio_id, symbol_a, symbol_b)
