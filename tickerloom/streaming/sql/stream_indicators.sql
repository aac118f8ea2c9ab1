-- uses: feature_table
SELECT *, count(*) OVER (PARTITION BY symbol) AS n_feature_rows
FROM feature_table
QUALIFY date = max(date) OVER (PARTITION BY symbol)
