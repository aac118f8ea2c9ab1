-- uses: pair_correlations
SELECT * FROM pair_correlations WHERE symbol_a < symbol_b AND n_days >= 60 AND abs(corr) >= 0.8
