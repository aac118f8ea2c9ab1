-- uses: score_saved_models, headline_sentiment
WITH latest_news AS (SELECT * FROM headline_sentiment QUALIFY date = max(date) OVER (PARTITION BY symbol))
SELECT symbol, scored.date, close, prediction, predicted_return, latest_news.date AS news_date,
       coalesce(n_headlines, 0) AS n_headlines, 'Dry run: the tone is ' || summary || ', score ' || score || '.' AS summary,
       coalesce(score > 0, false) AS increase_weights
FROM score_saved_models scored LEFT JOIN latest_news USING (symbol)
QUALIFY scored.date = max(scored.date) OVER (PARTITION BY symbol)
