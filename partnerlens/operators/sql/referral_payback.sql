WITH dim AS (
    SELECT a.marker, p.marker AS parent_marker,
           CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child,
           CAST(date_trunc('month', a.created_at) AS DATE) AS child_reg_month
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
),
m AS (
    SELECT l.marker, date_trunc('month', l.booked_at) AS report_month,
           sum(CAST(coalesce(l.action_profit, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01)
         - sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS margin
    FROM actions l
    WHERE l.type = 'action' AND l.action_type = 'booking' AND l.action_state = 'paid'
      AND l.booked_at >= TIMESTAMP '2014-01-01 00:00:00'
      AND l.campaign_id NOT IN (0)
    GROUP BY 1, 2
),
p AS (
    SELECT l.referral_marker AS marker, date_trunc('month', l.booked_at) AS report_month,
           sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS payout
    FROM actions l
    WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
      AND l.booked_at >= TIMESTAMP '2014-01-01 00:00:00'
      AND l.id IN (SELECT id FROM actions
                   WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
                     AND booked_at >= TIMESTAMP '2014-01-01 00:00:00')
    GROUP BY 1, 2
),
monthly AS (
    SELECT coalesce(m.marker, p.marker) AS marker,
           coalesce(m.report_month, p.report_month) AS report_month,
           coalesce(m.margin, 0) AS margin, coalesce(p.payout, 0) AS payout
    FROM m FULL JOIN p ON m.marker = p.marker AND m.report_month = p.report_month
),
steps AS (
    SELECT mo.marker, d.parent_marker, d.child_reg_month, mo.report_month,
           sum(mo.margin) OVER (PARTITION BY mo.marker ORDER BY mo.report_month) AS cum_margin,
           sum(mo.margin) OVER (PARTITION BY mo.marker) AS total_margin,
           sum(mo.payout) OVER (PARTITION BY mo.marker) AS total_payouts
    FROM monthly mo JOIN dim d ON d.marker = mo.marker AND d.flag_child = 1
),
per_child AS (
    SELECT marker, parent_marker, child_reg_month,
           max(total_margin) AS margin, max(total_payouts) AS payouts,
           CAST(min(CASE WHEN total_payouts > 0 AND cum_margin >= total_payouts
                         THEN report_month END) AS DATE) AS payback_month
    FROM steps
    GROUP BY marker, parent_marker, child_reg_month
)
SELECT marker, parent_marker, child_reg_month,
       CAST(margin AS DECIMAL(38,10)) AS margin,
       CAST(payouts AS DECIMAL(38,10)) AS payouts,
       CAST(margin - payouts AS DECIMAL(38,10)) AS net,
       margin >= payouts AS paid_back,
       payback_month,
       CAST(date_diff('month', child_reg_month, payback_month) AS INTEGER) AS months_to_payback
FROM per_child
