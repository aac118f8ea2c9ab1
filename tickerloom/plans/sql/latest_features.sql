-- uses: feature_table
SELECT * EXCLUDE (open, high, low, volume, ret), (max(date) OVER () - date)::INTEGER AS days_behind
FROM feature_table
QUALIFY date = max(date) OVER (PARTITION BY symbol)
