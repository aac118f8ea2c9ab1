-- uses: document_words
-- The CRC-32 of the id's digits, bit by bit with the reflected polynomial 0xEDB88320.
WITH checked AS (
    SELECT doc_id, lowered, xor(4294967295, list_reduce(
        flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384), 4294967295)) % 10 = 0 AS held_out
    FROM document_words),
tokens AS (SELECT doc_id, held_out, unnest(list_append(lowered, '')) AS token FROM checked),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
