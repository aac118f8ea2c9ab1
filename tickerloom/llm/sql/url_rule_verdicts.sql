WITH rules(verdict, suffix, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
rests AS (SELECT page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest FROM pages),
places AS (SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS place, split_part(place, '/', 1) AS written FROM rests),
urls AS (
    SELECT page_id, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(written) + 1:] AS path
    FROM places)
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON (host = suffix OR ends_with(host, '.' || suffix)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
