-- uses: dedup_bars
SELECT symbol, min(session) AS first_missing, max(session) AS last_missing, count(*) AS n_sessions
FROM (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM dedup_bars)
JOIN (SELECT DISTINCT date AS session FROM dedup_bars) ON session > date AND session < next_date
GROUP BY symbol, date
