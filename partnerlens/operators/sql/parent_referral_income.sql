SELECT l.marker, CAST(date_trunc('month', l.booked_at) AS DATE) AS report_month,
       CAST(count(DISTINCT l.referral_marker) AS BIGINT) AS children,
       CAST(count(DISTINCT l.internal_id) AS BIGINT) AS payouts,
       CAST(sum(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01) AS DECIMAL(38,10)) AS payout_usd
FROM actions l
WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND l.booked_at >= TIMESTAMP '2014-01-01 00:00:00'
  AND l.id IN (SELECT id FROM actions
               WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
                 AND booked_at >= TIMESTAMP '2014-01-01 00:00:00')
GROUP BY 1, 2
