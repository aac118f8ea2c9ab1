-- uses: known_returns
SELECT symbol, count(*) AS n_days,
       if(min(market) < max(market), regr_slope(ret, market), NULL) AS beta,
       avg(ret) - beta * avg(market) AS alpha,
       if(min(market) < max(market) AND min(ret) < max(ret), corr(ret, market), NULL) AS corr
FROM (SELECT *, median(ret) OVER (PARTITION BY date) AS market FROM known_returns)
GROUP BY symbol
