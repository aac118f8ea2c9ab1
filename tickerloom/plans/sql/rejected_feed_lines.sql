-- uses: feed_lines
SELECT response_id, line_no, symbol, line, reason FROM feed_lines WHERE reason IS NOT NULL
