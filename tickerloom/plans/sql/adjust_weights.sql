-- uses: positions, portfolio_decision
WITH scaled AS (
    SELECT portfolio_id, symbol, weight,
           CASE WHEN increase_weights AND predicted_return > 1e-9 THEN 1.1
                WHEN NOT increase_weights THEN 0.9
                ELSE 1 END::DOUBLE AS factor
    FROM positions LEFT JOIN portfolio_decision USING (symbol)
)
SELECT *, if(sum(weight * factor) OVER whole > 1e-9, weight * factor / sum(weight * factor) OVER whole, NULL)
          AS recommended_weight
FROM scaled
WINDOW whole AS (PARTITION BY portfolio_id)
