WITH rows AS (
    SELECT DISTINCT * FROM action_log WHERE type = 'action' AND action_type = 'booking'
),
ordered AS (
    SELECT id, action_state, updated_at,
           CASE action_state WHEN 'processing' THEN 1 WHEN 'paid' THEN 2
                             WHEN 'cancelled' THEN 3 ELSE 0 END AS rnk
    FROM rows
),
steps AS (
    SELECT id, action_state, updated_at, rnk,
           lag(action_state) OVER (PARTITION BY id ORDER BY updated_at, rnk, action_state) AS prev
    FROM (SELECT DISTINCT id, action_state, updated_at, rnk FROM ordered)
),
paths AS (
    SELECT id, string_agg(action_state, '>' ORDER BY updated_at, rnk, action_state) AS path
    FROM steps WHERE prev IS NULL OR prev <> action_state
    GROUP BY 1
),
camp AS (
    SELECT id, campaign_id FROM (
        SELECT id, campaign_id,
               row_number() OVER (PARTITION BY id ORDER BY updated_at, campaign_id NULLS LAST) AS rn
        FROM rows) WHERE rn = 1
)
SELECT c.campaign_id, p.path, CAST(count(*) AS BIGINT) AS orders
FROM paths p JOIN camp c ON c.id = p.id
GROUP BY 1, 2
