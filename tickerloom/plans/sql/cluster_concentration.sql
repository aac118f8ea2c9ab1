-- uses: positions, correlation_clusters
WITH bets AS (
    SELECT portfolio_id, count(*) AS n, sum(weight * weight) AS squares, sum(weight) AS stake
    FROM positions LEFT JOIN correlation_clusters USING (symbol)
    GROUP BY portfolio_id, coalesce(cluster_symbol, symbol)
)
SELECT portfolio_id, sum(n)::BIGINT AS n_positions, count(*) AS n_clusters, sum(squares) AS hhi,
       sum(stake * stake) AS cluster_hhi, max(stake) AS max_cluster_weight
FROM bets
GROUP BY portfolio_id
