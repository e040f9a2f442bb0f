WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
)
SELECT l.*
FROM actions l
WHERE l.type = 'referral' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND l.booked_at >= TIMESTAMP '2014-01-01 00:00:00'
  AND l.referral_marker IN (SELECT marker FROM dim WHERE flag_child = 1)
  AND l.id IN (SELECT id FROM actions
               WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
                 AND booked_at >= TIMESTAMP '2014-01-01 00:00:00')
