WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child, a.created_at
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
    WHERE CAST(a.created_at AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2020-11-30'
),
first_paid AS (
    SELECT marker, min(booked_at) AS first_paid_at FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
    GROUP BY 1
),
j AS (
    SELECT d.*, f.first_paid_at,
           CAST(f.first_paid_at AS DATE) - CAST(d.created_at AS DATE) AS d
    FROM dim d LEFT JOIN first_paid f ON f.marker = d.marker
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS reg_month, CAST(flag_child AS INTEGER) AS flag_child,
       CAST(count(*) AS BIGINT) AS registered,
       CAST(count(CASE WHEN d BETWEEN 0 AND 30 THEN 1 END) AS BIGINT) AS within_30,
       CAST(count(CASE WHEN d BETWEEN 0 AND 90 THEN 1 END) AS BIGINT) AS within_90,
       CAST(count(first_paid_at) AS BIGINT) AS ever
FROM j
GROUP BY 1, 2
