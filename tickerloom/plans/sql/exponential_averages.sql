-- uses: dedup_bars
-- Each bar's average of the close for the spans 12, 20 and 26. `weight` is what the previous average has left.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM dedup_bars
), averaged AS (
    SELECT symbol, date, close, n, span, close AS ema, 1 - 2 / (span + 1) AS weight
    FROM numbered, unnest([12, 20, 26]) AS spans(span)
    WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.date, bar.close, bar.n, span,
           coalesce((weight * ema + 2 / (span + 1) * bar.close) / (weight + 2 / (span + 1)), ema, bar.close),
           if(bar.close IS NULL, weight, 1) * (1 - 2 / (span + 1))
    FROM averaged JOIN numbered bar ON bar.symbol = averaged.symbol AND bar.n = averaged.n + 1
)
SELECT * EXCLUDE (weight) FROM averaged
