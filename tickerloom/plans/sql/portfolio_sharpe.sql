-- uses: positions, supplied_returns, supplied_cells
WITH means AS (
    SELECT portfolio_id, if(count(mu) = count(*), sum(weight * mu), NULL) AS expected_return
    FROM positions LEFT JOIN supplied_returns USING (symbol)
    GROUP BY portfolio_id
), risks AS (
    SELECT a.portfolio_id, if(count(cov) = count(*), sum(a.weight * b.weight * cov), NULL) AS variance
    FROM positions a
    JOIN positions b ON b.portfolio_id = a.portfolio_id
    LEFT JOIN supplied_cells cell ON cell.portfolio_id = a.portfolio_id AND symbol_a = a.symbol AND symbol_b = b.symbol
    GROUP BY a.portfolio_id
)
SELECT *, CASE WHEN variance > 1e-12 THEN (expected_return - 0.01) / sqrt(variance) END AS sharpe
FROM means JOIN risks USING (portfolio_id)
