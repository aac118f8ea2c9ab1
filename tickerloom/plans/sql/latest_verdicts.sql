-- uses: verdicts
SELECT * FROM verdicts
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, replied_at DESC, reply_id DESC) = 1
