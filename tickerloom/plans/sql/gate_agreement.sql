-- uses: headline_sentiment, daily_verdicts
SELECT date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (score > 0 AND increase_weights) AS n_both,
       count(*) FILTER (score > 0 AND NOT increase_weights) AS n_only_lexicon,
       count(*) FILTER (score <= 0 AND increase_weights) AS n_only_model,
       count(*) FILTER (score <= 0 AND NOT increase_weights) AS n_neither,
       (n_both + n_neither) / count(*) AS agreement
FROM headline_sentiment JOIN daily_verdicts USING (symbol, date)
GROUP BY month_start
