SELECT DISTINCT l.internal_id, l.id, l.marker, l.referral_marker, l.campaign_id, l.booked_at,
       CAST(CAST(coalesce(l.affiliate_commission, 0) AS DECIMAL(20,0)) * l.rate_usd * 0.01 AS DECIMAL(38,10)) AS commission_usd,
       EXISTS (SELECT 1 FROM actions b
               WHERE b.id = l.id AND b.type = 'action' AND b.action_type = 'booking') AS has_booking
FROM actions l
WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND l.id NOT IN (SELECT id FROM actions
                   WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid')
