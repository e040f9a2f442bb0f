WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child,
           date_trunc('month', a.created_at) AS child_reg_month
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
    WHERE CAST(a.created_at AS DATE) >= DATE '2014-01-01'
),
last_booking AS (
    SELECT marker, max(date_trunc('month', booked_at)) AS last_month
    FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
      AND CAST(booked_at AS DATE) >= DATE '2014-01-01'
    GROUP BY 1
),
lt AS (
    SELECT d.flag_child, coalesce(datediff('month', d.child_reg_month, b.last_month), 0) AS lifetime
    FROM dim d LEFT JOIN last_booking b ON b.marker = d.marker
),
ranked AS (
    SELECT flag_child, lifetime,
           row_number() OVER (PARTITION BY flag_child ORDER BY lifetime) AS rn,
           count(*) OVER (PARTITION BY flag_child) AS n
    FROM lt
)
SELECT CAST(flag_child AS INTEGER) AS flag_child, CAST(max(n) AS BIGINT) AS n,
       CAST(max(CASE WHEN rn = ceil(0.25 * n) THEN lifetime END) AS INTEGER) AS q25,
       CAST(max(CASE WHEN rn = ceil(0.50 * n) THEN lifetime END) AS INTEGER) AS q50,
       CAST(max(CASE WHEN rn = ceil(0.75 * n) THEN lifetime END) AS INTEGER) AS q75
FROM ranked GROUP BY 1
