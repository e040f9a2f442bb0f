WITH per_order AS (
    SELECT id, marker,
           min(CASE WHEN action_state = 'paid' THEN updated_at END) AS first_paid,
           max(CASE WHEN action_state = 'cancelled' THEN updated_at END) AS last_cancel
    FROM action_log
    WHERE type = 'action' AND action_type = 'booking'
    GROUP BY 1, 2
)
SELECT marker,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(first_paid) AS BIGINT) AS paid_orders,
       CAST(count(CASE WHEN last_cancel >= first_paid THEN 1 END) AS BIGINT) AS cancelled_after_paid,
       CASE WHEN count(first_paid) > 0
            THEN CAST(count(CASE WHEN last_cancel >= first_paid THEN 1 END) AS DOUBLE) / count(first_paid)
       END AS cancel_rate
FROM per_order
GROUP BY 1
