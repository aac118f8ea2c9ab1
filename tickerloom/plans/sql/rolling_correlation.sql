-- uses: watched_pairs, known_returns
WITH shared AS (
    SELECT symbol_a, symbol_b, a.date, a.ret AS x, b.ret AS y
    FROM (SELECT DISTINCT symbol_a, symbol_b FROM watched_pairs)
    JOIN known_returns a ON a.symbol = symbol_a
    JOIN known_returns b ON b.symbol = symbol_b AND b.date = a.date
)
SELECT symbol_a, symbol_b, date, min(date) OVER recent AS window_start,
       if(min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent,
          corr(x, y) OVER recent, NULL) AS corr
FROM shared
WINDOW recent AS (PARTITION BY symbol_a, symbol_b ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60 AND date = max(date) OVER (PARTITION BY symbol_a, symbol_b, last_day(date))
