-- uses: feature_table
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT * FROM feature_table WHERE symbol IN (SELECT symbol FROM saved_trees)
), tree_nodes AS MATERIALIZED (
    SELECT symbol, tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM saved_trees
), walks AS (
    SELECT symbol, date, tree_id, 0 AS place FROM inputs JOIN saved_trees USING (symbol)
    UNION ALL
    SELECT symbol, date, tree_id, child
    FROM (
        SELECT symbol, date, tree_id, place,
               CASE feature WHEN 'sma_20' THEN sma_20 WHEN 'ema_20' THEN ema_20 WHEN 'volatility' THEN volatility
                            WHEN 'sma_50' THEN sma_50 WHEN 'rsi' THEN rsi WHEN 'macd' THEN macd
                            WHEN 'macd_signal' THEN macd_signal END AS tested,
               CASE WHEN tested <= threshold THEN left_child WHEN tested > threshold THEN right_child END AS child
        FROM walks JOIN tree_nodes USING (symbol, tree_id, place) JOIN inputs USING (symbol, date)
        WHERE isfinite(threshold)
    )
    WHERE child > place
), leaves AS (
    SELECT symbol, date, value
    FROM walks JOIN tree_nodes USING (symbol, tree_id, place)
    WHERE feature IS NULL AND isfinite(value)
)
SELECT symbol, date, close, count(value) AS n_trees, avg(value) AS prediction,
       prediction / nullif(close, 0) - 1 AS predicted_return
FROM inputs LEFT JOIN leaves USING (symbol, date)
GROUP BY symbol, date, close
