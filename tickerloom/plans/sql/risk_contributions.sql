-- uses: return_covariance
WITH parts AS (
    SELECT a.portfolio_id, a.symbol, a.weight, a.weight * sum(b.weight * cov) AS contribution
    FROM return_covariance cell
    JOIN positions a ON a.portfolio_id = cell.portfolio_id AND a.symbol = symbol_a
    JOIN positions b ON b.portfolio_id = cell.portfolio_id AND b.symbol = symbol_b
    GROUP BY a.portfolio_id, a.symbol, a.weight
)
SELECT *, if(sum(contribution) OVER whole > 1e-12, contribution / sum(contribution) OVER whole, NULL) AS risk_share
FROM parts
WINDOW whole AS (PARTITION BY portfolio_id)
