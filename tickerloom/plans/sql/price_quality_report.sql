-- uses: typed_prices
SELECT symbol, source_rank, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_loads,
       count(*) FILTER (date IS NULL) AS n_bad_dates, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date, n_rows - n_bad_dates - n_dates AS n_repeats,
       count(*) FILTER (open + high + low + close + volume IS NULL) AS n_incomplete,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 OR high < low) AS n_impossible
FROM typed_prices
GROUP BY symbol, source_rank
