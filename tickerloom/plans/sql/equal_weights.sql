-- uses: positions
SELECT portfolio_id, symbol, weight, 1 / n_members AS equal_weight, equal_weight - weight AS trade FROM positions
