-- uses: usable_headlines
SELECT symbol, date, count(*) AS n_headlines,
       'Analyze the following news headlines and provide a market sentiment summary:'
       || string_agg(chr(10) || text, '' ORDER BY headline_id) AS request
FROM usable_headlines
GROUP BY symbol, date
