-- uses: score_saved_models
SELECT *, date - trained_through AS age
FROM score_saved_models
JOIN (SELECT symbol, max(trained_through) AS trained_through FROM saved_trees GROUP BY symbol) USING (symbol)
