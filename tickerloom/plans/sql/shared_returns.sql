-- uses: positions, known_returns
-- Each position's returns on the days that all members of its portfolio share.
SELECT portfolio_id, symbol, weight, date, ret
FROM positions JOIN known_returns USING (symbol)
QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n_members
