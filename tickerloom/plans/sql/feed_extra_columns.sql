-- uses: feed_lines
SELECT response_id, line_no, column_no, symbol, try_cast(taken[1] AS DATE) AS date,
       header[column_no] AS column_name, nullif(fields[column_no], '') AS raw_value
FROM (SELECT *, generate_subscripts(header, 1)::INTEGER AS column_no FROM feed_lines WHERE reason IS NULL)
WHERE NOT list_contains(places, column_no)
