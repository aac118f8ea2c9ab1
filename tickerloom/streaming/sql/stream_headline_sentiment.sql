-- uses: headline_scores
SELECT symbol, date - days_back::INTEGER AS window_start, count(*) AS n_headlines, sum(points)::BIGINT AS score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS summary
FROM (SELECT *, unnest(range(7)) AS days_back FROM headline_scores WHERE received_at::DATE - date <= 2)
GROUP BY symbol, window_start
