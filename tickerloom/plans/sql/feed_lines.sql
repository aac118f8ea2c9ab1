-- uses: checked_responses
WITH numbered AS (
    SELECT response_id, source, symbol, header, places,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM checked_responses
    WHERE reason IS NULL
), split AS (
    SELECT *, string_split(line, ',') AS fields, list_select(fields, places) AS taken
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT *,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT regexp_full_match(taken[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR taken[1] LIKE '0000%'
                 OR try_cast(taken[1] AS DATE) IS NULL THEN 'date'
            WHEN NOT list_bool_and([regexp_full_match(price, '|N/A|-?[0-9]+(\.[0-9]+)?') FOR price IN taken[2:5]])
                 THEN 'price'
            WHEN NOT regexp_full_match(taken[6], '|N/A|-?[0-9]{1,18}(\.0)?') THEN 'volume' END AS reason
FROM split
