SELECT marker, CAST(date_trunc('month', booked_at) AS DATE) AS bookings_month,
       CAST(count(DISTINCT internal_id) AS BIGINT) AS bookings,
       CAST(sum(CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01) AS DECIMAL(38,10)) AS profit
FROM actions
WHERE type = 'action' AND action_type = 'booking' AND action_state IN ('paid', 'processing')
  AND CAST(booked_at AS DATE) >= DATE '2014-01-01'
GROUP BY 1, 2
