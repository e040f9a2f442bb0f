WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
    WHERE CAST(a.created_at AS DATE) >= DATE '2014-01-01'
),
booking_side AS (
    SELECT date_trunc('month', l.booked_at) AS report_month, l.marker,
           count(DISTINCT l.internal_id) AS bookings,
           sum(CAST(coalesce(l.action_profit, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS revenue,
           sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS commission
    FROM actions l JOIN dim d ON d.marker = l.marker
    WHERE l.type = 'action' AND l.action_type = 'booking' AND l.action_state = 'paid'
      AND l.campaign_id IN (100, 101)
    GROUP BY 1, 2
),
booked_ids AS (
    SELECT DISTINCT date_trunc('month', booked_at) AS report_month, id FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
),
payout_side AS (
    SELECT date_trunc('month', l.booked_at) AS report_month, l.referral_marker AS marker,
           max(l.marker) AS parent_marker,
           count(DISTINCT l.internal_id) AS payouts_number,
           sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS payouts_value
    FROM actions l JOIN dim d ON d.marker = l.referral_marker AND d.flag_child = 1
    WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
      AND EXISTS (SELECT 1 FROM booked_ids b
                  WHERE b.id = l.id AND b.report_month = date_trunc('month', l.booked_at))
    GROUP BY 1, 2
)
SELECT CAST(p.report_month AS DATE) AS report_month, p.marker,
       CAST(abs(coalesce(b.bookings, 0) - p.payouts_number) AS BIGINT) AS abs_diff,
       CAST(b.bookings AS BIGINT) AS bookings,
       CAST(b.revenue AS DECIMAL(38,10)) AS revenue,
       CAST(b.commission AS DECIMAL(38,10)) AS commission,
       CAST(p.payouts_number AS BIGINT) AS payouts_number,
       CAST(p.payouts_value AS DECIMAL(38,10)) AS payouts_value,
       p.parent_marker
FROM payout_side p
LEFT JOIN booking_side b ON b.marker = p.marker AND b.report_month = p.report_month
