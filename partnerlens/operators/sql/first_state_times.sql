SELECT id AS order_id, marker, action_state,
       min(updated_at) AS first_at,
       max(booked_at) AS last_booked_at,
       CAST(count(*) AS BIGINT) AS versions
FROM action_log
WHERE CAST(booked_at AS DATE) >= DATE '2020-01-01'
  AND campaign_id = 99
  AND marker IN (100013, 107932, 115851)
  AND type = 'action' AND action_type = 'booking'
GROUP BY 1, 2, 3
