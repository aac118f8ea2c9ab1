-- uses: known_returns
-- Every ordered pair of symbols that share a day, by brute force.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL) AS corr
FROM known_returns a JOIN known_returns b ON a.date = b.date AND a.symbol <> b.symbol
GROUP BY ALL
