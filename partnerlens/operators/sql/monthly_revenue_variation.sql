WITH monthly AS (
    SELECT marker, date_trunc('month', booked_at) AS m,
           CAST(sum(CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01) AS DOUBLE) AS revenue
    FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state IN ('paid', 'processing')
      AND booked_at >= TIMESTAMP '2014-01-01 00:00:00' AND rate_usd IS NOT NULL
    GROUP BY 1, 2
),
s AS (
    SELECT marker, count(revenue) AS n_months, avg(revenue) AS mu, stddev_samp(revenue) AS sd
    FROM monthly GROUP BY 1
)
SELECT marker, CAST(n_months AS BIGINT) AS n_months, mu, sd,
       CASE WHEN mu <> 0 THEN 100 * sd / mu END AS cv_pct,
       CASE WHEN mu <> 0 THEN 100 * sd / mu END > 30 AS is_noisy
FROM s
