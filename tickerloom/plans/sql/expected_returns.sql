-- uses: daily_returns
SELECT symbol, count(ret) AS n_returns, 252 * avg(ret) AS mu, sqrt(252 * var_samp(ret)) AS sigma
FROM daily_returns
GROUP BY symbol
