WITH units AS (
    SELECT DISTINCT id, referral_marker, internal_id, marker, booked_at,
           CAST(coalesce(affiliate_commission, 0) AS DECIMAL(20,0)) * rate_usd * 0.01 AS commission
    FROM actions
    WHERE type = 'referral' AND action_type = 'booking' AND action_state = 'paid'
      AND referral_marker IS NOT NULL
)
SELECT id, referral_marker,
       CAST(count(DISTINCT internal_id) AS BIGINT) AS payouts,
       CAST(count(DISTINCT marker) AS BIGINT) AS parents,
       CAST(sum(commission) AS DECIMAL(38,10)) AS commission_usd,
       min(booked_at) AS first_booked_at,
       max(booked_at) AS last_booked_at
FROM units
GROUP BY 1, 2
HAVING count(DISTINCT internal_id) > 1
