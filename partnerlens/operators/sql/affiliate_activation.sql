WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child, a.created_at
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
),
first_paid AS (
    SELECT marker, min(booked_at) AS first_paid_at FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
    GROUP BY 1
)
SELECT d.marker, CAST(d.flag_child AS INTEGER) AS flag_child, d.created_at, f.first_paid_at,
       CAST(CAST(f.first_paid_at AS DATE) - CAST(d.created_at AS DATE) AS INTEGER) AS days_to_first_paid
FROM dim d LEFT JOIN first_paid f ON f.marker = d.marker
WHERE d.created_at IS NOT NULL
