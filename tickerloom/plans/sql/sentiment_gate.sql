WITH contents AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.choices[0].message.content') AS content
    FROM sentiment_replies
)
SELECT reply_id, symbol, date, coalesce(json_type(content) = 'VARCHAR', false) AS usable,
       if(usable, regexp_replace(content ->> '$', '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), NULL) AS summary,
       coalesce(contains(summary, 'positive'), false) AS increase_weights
FROM contents
