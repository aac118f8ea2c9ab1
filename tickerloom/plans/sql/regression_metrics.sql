-- uses: aged_predictions
SELECT symbol, count(*) AS n_rows, avg((prediction - close) ** 2) AS mse, avg(abs(prediction - close)) AS mae,
       CASE WHEN n_rows = 1 THEN NULL
            WHEN min(close) = max(close) THEN if(mse < 1e-18, 1, 0)
            ELSE 1 - mse / var_pop(close) END AS r2
FROM aged_predictions
WHERE age > 0 AND prediction IS NOT NULL
GROUP BY symbol
