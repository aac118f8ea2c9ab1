-- uses: headline_scores
SELECT symbol, date, count(*) AS n_headlines, sum(n_matches)::BIGINT AS n_matches, sum(points)::BIGINT AS score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS summary
FROM headline_scores
GROUP BY symbol, date
