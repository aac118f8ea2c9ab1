-- uses: aged_predictions
SELECT greatest(0, ceil(age / 30))::INTEGER AS age_band, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       median(abs(prediction / close - 1)) AS median_error, median(abs(sma_20 / close - 1)) AS baseline_error
FROM aged_predictions JOIN feature_table USING (symbol, date, close)
WHERE prediction IS NOT NULL AND close > 0
GROUP BY age_band
