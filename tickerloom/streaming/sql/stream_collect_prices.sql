-- uses: feed_lines
SELECT response_id, response.source, response.symbol, response.reason IS NULL AS usable,
       count(line_no) - count(parsed.reason) AS n_appended, count(parsed.reason) AS n_rejected,
       max(try_cast(taken[1] AS DATE)) FILTER (parsed.reason IS NULL) AS last_date
FROM checked_responses response LEFT JOIN feed_lines parsed USING (response_id)
GROUP BY ALL
