SELECT a.marker, CAST(date_trunc('month', a.created_at) AS DATE) AS reg_month,
       CAST(count(DISTINCT l.internal_id) AS BIGINT) AS bookings,
       min(l.booked_at) AS first_booked_at,
       max(l.booked_at) AS last_booked_at
FROM affiliate_infos a
JOIN actions l ON l.marker = a.marker
WHERE a.created_at IS NOT NULL
  AND l.type = 'action' AND l.action_type = 'booking' AND l.action_state = 'paid'
  AND l.booked_at < date_trunc('month', a.created_at)
GROUP BY 1, 2
