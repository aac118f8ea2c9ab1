-- uses: positions
WITH lots AS (
    SELECT portfolio_id, count(*) AS n_rows, n_rows - count(*) FILTER (isfinite(weight)) AS n_missing_weights
    FROM holdings
    GROUP BY portfolio_id
), checks AS (
    SELECT portfolio_id, n_rows, n_rows - count(*) AS n_repeats, n_missing_weights,
           count(*) FILTER (weight < -1e-9 OR weight > 1 + 1e-9) AS n_out_of_bounds,
           count(*) FILTER (symbol NOT IN (SELECT symbol FROM stock_prices)) AS n_unpriced,
           abs(sum(weight) - 1) <= 1e-6 AS sums_to_one
    FROM positions JOIN lots USING (portfolio_id)
    GROUP BY portfolio_id, n_rows, n_missing_weights
)
SELECT *, sums_to_one AND n_missing_weights + n_out_of_bounds + n_unpriced = 0 AS is_valid FROM checks
