SELECT campaign_id, CAST(date_trunc('month', booked_at) AS DATE) AS report_month, action_state,
       CAST(count(DISTINCT internal_id) AS BIGINT) AS bookings,
       CAST(sum(CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01) AS DECIMAL(38,10)) AS revenue,
       CAST(sum(CAST(coalesce(affiliate_commission, 0) AS DECIMAL(20,0)) * rate_usd * 0.01) AS DECIMAL(38,10)) AS commission
FROM actions
WHERE type = 'action' AND action_type = 'booking' AND booked_at >= TIMESTAMP '2014-01-01 00:00:00'
GROUP BY 1, 2, 3
