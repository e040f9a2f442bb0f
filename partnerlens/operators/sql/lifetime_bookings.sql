WITH dim AS (
    SELECT a.marker
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    WHERE CAST(a.created_at AS DATE) >= DATE '2014-01-01'
)
SELECT l.marker,
       CAST(min(date_trunc('month', l.booked_at)) AS DATE) AS bookings_month_min,
       CAST(max(date_trunc('month', l.booked_at)) AS DATE) AS bookings_month_max,
       CAST(count(DISTINCT l.internal_id) AS BIGINT) AS bookings,
       CAST(sum(CAST(coalesce(l.action_profit, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS revenue,
       CAST(sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS commission,
       CAST(sum(CAST(coalesce(l.action_profit, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01)
          - sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS margin
FROM actions l JOIN dim d ON d.marker = l.marker
WHERE l.type = 'action' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND CAST(l.booked_at AS DATE) >= DATE '2014-01-01'
GROUP BY 1
