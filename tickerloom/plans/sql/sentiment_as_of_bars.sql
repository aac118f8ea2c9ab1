-- uses: dedup_bars, verdicts
SELECT bar.symbol, bar.date, reply_id, (bar.date - known.date)::INTEGER AS age_days,
       coalesce(increase_weights, false) AS increase_weights
FROM dedup_bars bar
LEFT JOIN verdicts known ON known.symbol = bar.symbol AND known.date <= bar.date AND replied_at::DATE <= bar.date
QUALIFY row_number() OVER (
    PARTITION BY bar.symbol, bar.date ORDER BY known.date DESC, replied_at DESC, reply_id DESC
) = 1
