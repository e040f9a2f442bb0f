SELECT internal_id, id, marker, type, action_state, booked_at,
       CAST(date_trunc('month', booked_at) AS DATE) AS report_month,
       CAST(CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01 AS DECIMAL(38,10)) AS revenue_usd,
       CAST(CAST(coalesce(affiliate_commission, 0) AS DECIMAL(20,0)) * rate_usd * 0.01 AS DECIMAL(38,10)) AS commission_usd,
       CAST(CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01
          - CAST(coalesce(affiliate_commission, 0) AS DECIMAL(20,0)) * rate_usd * 0.01 AS DECIMAL(38,10)) AS margin_usd
FROM actions
