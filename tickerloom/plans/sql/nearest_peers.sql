-- uses: pair_correlations
SELECT symbol_a AS symbol,
       row_number() OVER (PARTITION BY symbol_a ORDER BY round(corr, 9) DESC, symbol_b)::INTEGER AS peer_rank,
       symbol_b AS peer, n_days, corr
FROM pair_correlations
WHERE n_days >= 60 AND corr IS NOT NULL
QUALIFY peer_rank <= 5
