WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child,
           date_trunc('month', a.created_at) AS reg_month
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
    WHERE CAST(a.created_at AS DATE) >= DATE '2014-01-01'
),
months AS (
    SELECT DISTINCT date_trunc('month', pdate) AS report_month FROM all_dates
    WHERE pdate BETWEEN DATE '2014-01-01' AND DATE '2020-11-30'
),
grid AS (
    SELECT d.marker, d.flag_child, d.reg_month, m.report_month,
           datediff('month', d.reg_month, m.report_month) + 1 AS number_of_months
    FROM dim d JOIN months m ON m.report_month >= d.reg_month
),
activity AS (
    SELECT DISTINCT marker, date_trunc('month', booked_at) AS bookings_month
    FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state IN ('paid', 'processing')
      AND CAST(booked_at AS DATE) >= DATE '2014-01-01'
)
SELECT CAST(g.reg_month AS DATE) AS child_reg_month, CAST(g.number_of_months AS INTEGER) AS number_of_months,
       CAST(g.flag_child AS INTEGER) AS flag_child,
       CAST(count(DISTINCT g.marker) AS BIGINT) AS markers,
       CAST(count(DISTINCT a.marker) AS BIGINT) AS active_markers,
       CAST(count(DISTINCT a.marker) AS DOUBLE) / count(DISTINCT g.marker) AS retention
FROM grid g
LEFT JOIN activity a ON a.marker = g.marker AND a.bookings_month = g.report_month
WHERE g.number_of_months <= 100
GROUP BY 1, 2, 3
