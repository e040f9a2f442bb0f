WITH dim AS (
    SELECT a.marker, p.marker AS parent_marker
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
)
SELECT l.marker, l.campaign_id,
       CAST(date_trunc('month', l.booked_at) AS DATE) AS report_month,
       any_value(d.parent_marker) AS parent_marker,
       CAST(count(DISTINCT l.internal_id) AS BIGINT) AS bookings,
       CAST(sum(CAST(coalesce(l.action_profit, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS revenue,
       CAST(sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS commission
FROM actions l
JOIN dim d ON d.marker = l.marker
WHERE l.type = 'action' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND l.booked_at >= TIMESTAMP '2014-01-01 00:00:00'
  AND l.campaign_id IS NOT NULL AND l.campaign_id NOT IN (0)
GROUP BY 1, 2, 3
