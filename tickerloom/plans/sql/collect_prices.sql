-- uses: feed_lines
SELECT symbol, try_cast(taken[1] AS DATE) AS date,
       try_cast(taken[2] AS DOUBLE) AS open, try_cast(taken[3] AS DOUBLE) AS high,
       try_cast(taken[4] AS DOUBLE) AS low, try_cast(taken[5] AS DOUBLE) AS close,
       try_cast(split_part(taken[6], '.', 1) AS BIGINT) AS volume,
       if(source = 'a', 0, 1) AS source_rank, response_id AS ingest_seq
FROM feed_lines
WHERE reason IS NULL
