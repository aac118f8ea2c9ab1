-- uses: feature_table
SELECT date, count(*) AS n_symbols, count(*) FILTER (ret > 0) AS n_up, count(*) FILTER (ret < 0) AS n_down,
       count(*) FILTER (close - sma_50 > 1e-6) AS n_above_sma_50,
       count(*) FILTER (macd - macd_signal > 1e-6) AS n_macd_above,
       median(ret) AS median_ret, avg(rsi) AS mean_rsi
FROM feature_table
GROUP BY date
