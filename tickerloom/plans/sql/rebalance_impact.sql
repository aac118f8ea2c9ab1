-- uses: adjust_weights, portfolio_sharpe
WITH moves AS (
    SELECT portfolio_id, sum(abs(recommended_weight - weight)) / 2 AS turnover, sum(weight ** 2) AS hhi_before,
           sum(recommended_weight ** 2) AS hhi_after,
           if(count(mu) = count(*), sum(recommended_weight * mu), NULL) AS mean_after
    FROM adjust_weights LEFT JOIN supplied_returns USING (symbol)
    GROUP BY portfolio_id
), risks AS (
    SELECT a.portfolio_id,
           if(count(cov) = count(*), sum(a.recommended_weight * b.recommended_weight * cov), NULL) AS risk_after
    FROM adjust_weights a
    JOIN adjust_weights b ON b.portfolio_id = a.portfolio_id
    LEFT JOIN supplied_cells cell ON cell.portfolio_id = a.portfolio_id AND symbol_a = a.symbol AND symbol_b = b.symbol
    GROUP BY a.portfolio_id
)
SELECT portfolio_id, turnover, hhi_before, hhi_after, sharpe AS sharpe_before,
       CASE WHEN risk_after > 1e-12 THEN (mean_after - 0.01) / sqrt(risk_after) END AS sharpe_after
FROM moves JOIN risks USING (portfolio_id) JOIN portfolio_sharpe USING (portfolio_id)
