-- uses: sentiment_gate
SELECT gate.symbol, gate.date, replied_at, reply_id, increase_weights
FROM sentiment_gate gate JOIN sentiment_replies USING (reply_id)
WHERE usable
