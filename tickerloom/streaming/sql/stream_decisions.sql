-- uses: positions, latest_verdicts
SELECT portfolio_id, symbol, weight, reply_id, date AS sentiment_date,
       coalesce(increase_weights, false) AS increase_weights
FROM positions LEFT JOIN latest_verdicts USING (symbol)
