WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
    WHERE CAST(a.created_at AS DATE) >= DATE '2014-01-01'
)
SELECT l.referral_marker AS marker,
       CAST(min(date_trunc('month', l.booked_at)) AS DATE) AS payouts_month_min,
       CAST(max(date_trunc('month', l.booked_at)) AS DATE) AS payouts_month_max,
       CAST(count(DISTINCT l.internal_id) AS BIGINT) AS payouts_ref,
       CAST(sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS payouts_profit
FROM actions l JOIN dim d ON d.marker = l.referral_marker AND d.flag_child = 1
WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND CAST(l.booked_at AS DATE) >= DATE '2014-01-01'
GROUP BY 1
