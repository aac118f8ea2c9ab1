-- uses: verdicts
SELECT * FROM verdicts
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY replied_at DESC, reply_id DESC) = 1
