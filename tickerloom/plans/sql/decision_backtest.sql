-- uses: aged_predictions, training_matrix, sentiment_as_of_bars
SELECT date_trunc('month', date)::DATE AS month_start,
       CASE WHEN increase_weights AND predicted_return > 1e-9 THEN 'increase'
            WHEN NOT increase_weights THEN 'decrease'
            ELSE 'hold' END AS action,
       count(*) AS n_decisions, count(*) FILTER (next_return > 0) AS n_rose,
       avg(next_return) AS mean_next_return, median(next_return) AS median_next_return
FROM aged_predictions JOIN training_matrix USING (symbol, date) JOIN sentiment_as_of_bars USING (symbol, date)
WHERE age > 0 AND next_return IS NOT NULL
GROUP BY ALL
