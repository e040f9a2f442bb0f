WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY id
               ORDER BY updated_at DESC,
                        CASE action_state WHEN 'cancelled' THEN 3 WHEN 'paid' THEN 2
                                          WHEN 'processing' THEN 1 ELSE 0 END DESC,
                        booked_at DESC, marker DESC, campaign_id DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY id) AS versions,
           min(updated_at) OVER (PARTITION BY id) AS first_updated_at
    FROM action_log
)
SELECT id, marker, campaign_id, action_state, booked_at, updated_at,
       CAST(versions AS BIGINT) AS versions, first_updated_at
FROM ranked WHERE rn = 1
