-- uses: positions
SELECT portfolio_id, count(*) AS n_positions, sum(weight) AS total_weight, sum(weight * weight) AS hhi
FROM positions
GROUP BY portfolio_id
