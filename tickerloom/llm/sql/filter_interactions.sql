-- uses: document_words
WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
judged AS (
    SELECT coalesce(source, '') AS part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(w.text, '[A-Z]')) > 2 * length(w.text), 'C', ''),
                  if(regexp_matches(w.text, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY w.text), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM document_words w JOIN documents USING (doc_id)),
walked AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
           count(*) FILTER (arrives AND fails AND good) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
    FROM walked GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
