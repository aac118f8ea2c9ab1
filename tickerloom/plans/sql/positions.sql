SELECT portfolio_id, symbol, sum(if(isfinite(weight), weight, 0)) AS weight,
       count(*) OVER (PARTITION BY portfolio_id) AS n_members
FROM holdings
GROUP BY portfolio_id, symbol
