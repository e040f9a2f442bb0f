WITH rows AS (
    SELECT * FROM action_log WHERE type = 'action' AND action_type = 'booking'
),
per_order AS (
    SELECT id,
           min(CASE WHEN action_state = 'processing' THEN updated_at END) AS processing_at,
           min(CASE WHEN action_state = 'paid' THEN updated_at END) AS paid_at,
           min(CASE WHEN action_state = 'cancelled' THEN updated_at END) AS cancelled_at
    FROM rows GROUP BY 1
),
camp AS (
    SELECT id, campaign_id FROM (
        SELECT id, campaign_id,
               row_number() OVER (PARTITION BY id ORDER BY updated_at, campaign_id NULLS LAST) AS rn
        FROM rows) WHERE rn = 1
),
g AS (
    SELECT c.campaign_id, o.id,
           (epoch_us(o.paid_at) - epoch_us(o.processing_at)) / 86400000000.0 AS to_paid,
           (epoch_us(o.cancelled_at) - epoch_us(o.processing_at)) / 86400000000.0 AS to_cancel
    FROM per_order o JOIN camp c ON c.id = o.id
)
SELECT campaign_id,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(to_paid) AS BIGINT) AS paid_orders,
       avg(to_paid) AS mean_days_to_paid,
       max(to_paid) AS max_days_to_paid,
       CAST(count(CASE WHEN to_paid < 0 THEN 1 END) AS BIGINT) AS negative_paid_gaps,
       CAST(count(to_cancel) AS BIGINT) AS cancelled_orders,
       avg(to_cancel) AS mean_days_to_cancel
FROM g GROUP BY 1
