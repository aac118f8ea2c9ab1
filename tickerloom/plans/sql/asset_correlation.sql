-- uses: watched_pairs, pair_correlations
SELECT watchlist_id, symbol_a, symbol_b, coalesce(n_days, 0) AS n_days, corr
FROM watched_pairs LEFT JOIN pair_correlations USING (symbol_a, symbol_b)
