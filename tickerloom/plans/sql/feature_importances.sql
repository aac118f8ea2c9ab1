WITH inputs AS (
    SELECT unnest(['sma_20', 'ema_20', 'volatility', 'sma_50', 'rsi', 'macd', 'macd_signal']) AS feature
), shares AS (
    SELECT symbol, tree_id, feature, gain / sum(gain) OVER (PARTITION BY symbol, tree_id) AS share
    FROM (SELECT symbol, tree_id, unnest(nodes, recursive := true) FROM saved_trees) JOIN inputs USING (feature)
    WHERE isfinite(gain) AND gain > 0
), forests AS (
    SELECT symbol, count(DISTINCT tree_id) AS n_trees
    FROM (SELECT DISTINCT symbol FROM saved_trees) LEFT JOIN shares USING (symbol)
    GROUP BY symbol
)
SELECT symbol, feature, n_trees, coalesce(sum(share) / n_trees, 0) AS importance
FROM (SELECT * FROM forests, inputs) LEFT JOIN shares USING (symbol, feature)
GROUP BY symbol, feature, n_trees
