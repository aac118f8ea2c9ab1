-- uses: feature_table
WITH cells AS (
    UNPIVOT (SELECT * REPLACE (volume::DOUBLE AS volume) FROM feature_table)
    ON COLUMNS(* EXCLUDE (symbol, date)) INTO NAME col VALUE value
)
SELECT a.col AS col_a, b.col AS col_b, count(*) AS n_rows,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS corr
FROM cells a JOIN cells b USING (symbol, date)
GROUP BY ALL
