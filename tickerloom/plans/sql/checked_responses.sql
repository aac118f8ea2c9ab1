-- Every response with its lines, the positions of the six columns in its header, and why it is unusable.
WITH split AS (
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lines[1], ',') AS header,
           CASE source WHEN 'a' THEN ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']
                       WHEN 'b' THEN ['timestamp', 'open', 'high', 'low', 'close', 'volume'] END AS wanted
    FROM feed_responses
)
SELECT *, [list_position(header, name) FOR name IN wanted] AS places,
       CASE WHEN status IS NULL THEN 'no_status'
            WHEN status <> 200 THEN 'bad_status'
            WHEN wanted IS NULL THEN 'unknown_source'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT list_has_all(header, wanted) THEN 'bad_header' END AS reason
FROM split
