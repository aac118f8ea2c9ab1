-- uses: pair_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol_a, symbol_b FROM pair_correlations WHERE n_days >= 60 AND corr >= 0.8
), reach AS (
    SELECT DISTINCT symbol, symbol AS other FROM dedup_bars
    UNION
    SELECT symbol, symbol_b FROM reach JOIN links ON symbol_a = other
)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
