-- uses: score_saved_models, latest_verdicts
SELECT symbol, scored.date, close, prediction, predicted_return, reply_id,
       coalesce(increase_weights, false) AS increase_weights
FROM score_saved_models scored LEFT JOIN latest_verdicts USING (symbol)
QUALIFY scored.date = max(scored.date) OVER (PARTITION BY symbol)
