-- uses: collect_prices
SELECT if(source_rank = 0, 'a', 'b') AS source, symbol, count(DISTINCT ingest_seq) AS n_files, count(*) AS n_rows,
       min(date) AS first_date, max(date) AS last_date, avg(close) AS mean_close, max(volume) AS max_volume
FROM collect_prices
GROUP BY ALL
