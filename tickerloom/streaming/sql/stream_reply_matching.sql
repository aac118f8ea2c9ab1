-- uses: verdicts
SELECT headline_id, news.symbol, news.date, reply_id,
       (epoch_us(replied_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM headlines news
LEFT JOIN verdicts reply ON reply.symbol = news.symbol AND reply.date = news.date
                        AND replied_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS
WHERE news.symbol IS NOT NULL AND news.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY replied_at, reply_id) = 1
