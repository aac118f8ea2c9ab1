-- uses: checked_responses
SELECT response_id, source, symbol, status, reason,
       EXISTS (
           SELECT 1 FROM checked_responses later
           WHERE later.reason IS NULL AND later.source = failed.source AND later.symbol = failed.symbol
             AND later.fetched_at > failed.fetched_at
       ) AS recovered
FROM checked_responses failed
WHERE reason IS NOT NULL
