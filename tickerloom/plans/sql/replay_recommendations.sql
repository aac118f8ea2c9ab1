-- uses: positions, known_returns, aged_predictions, sentiment_as_of_bars
WITH held AS (
    SELECT portfolio_id, symbol, weight / sum(weight) OVER whole AS weight, count(*) OVER whole AS n_members
    FROM positions WHERE weight > 1e-9 WINDOW whole AS (PARTITION BY portfolio_id)),
decided AS (
    SELECT symbol, date, CASE WHEN NOT increase_weights THEN 0.9 WHEN predicted_return > 1e-9 THEN 1.1 ELSE 1 END::DOUBLE AS factor
    FROM aged_predictions JOIN sentiment_as_of_bars USING (symbol, date) WHERE age > 0),
shared AS (
    SELECT * FROM held JOIN known_returns USING (symbol) LEFT JOIN decided USING (symbol, date)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n_members),
grown AS (
    SELECT *, weight * product(coalesce(factor, 1)) OVER (PARTITION BY portfolio_id, symbol ORDER BY date) AS later,
           later / coalesce(factor, 1) AS earlier
    FROM shared QUALIFY date >= min(date) FILTER (factor IS NOT NULL) OVER (PARTITION BY portfolio_id)),
shares AS (
    SELECT *, earlier / sum(earlier) OVER same_day AS old, later / sum(later) OVER same_day AS new
    FROM grown WINDOW same_day AS (PARTITION BY portfolio_id, date)),
daily AS (
    SELECT portfolio_id, date, sum(old * ret) AS strategy, sum(weight * ret) AS baseline, sum(abs(new - old)) / 2 AS turnover,
           sum(new * new) AS hhi
    FROM shares GROUP BY ALL)
SELECT portfolio_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days, product(1 + strategy) - 1 AS strategy_return,
       product(1 + baseline) - 1 AS baseline_return, sum(turnover) AS turnover, arg_max(hhi, date) AS hhi
FROM daily GROUP BY ALL
