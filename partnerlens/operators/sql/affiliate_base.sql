WITH dim AS (
    SELECT a.marker, CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child,
           date_trunc('month', a.created_at) AS reg_month
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
),
months AS (
    SELECT DISTINCT date_trunc('month', pdate) AS report_month FROM all_dates
    WHERE pdate BETWEEN DATE '2014-01-01' AND DATE '2020-11-30'
)
SELECT CAST(m.report_month AS DATE) AS report_month,
       CAST(count(CASE WHEN d.flag_child = 1 AND d.reg_month = m.report_month THEN 1 END) AS BIGINT) AS new_child,
       CAST(count(CASE WHEN d.flag_child = 0 AND d.reg_month = m.report_month THEN 1 END) AS BIGINT) AS new_non_child,
       CAST(count(CASE WHEN d.flag_child = 1 AND d.reg_month < m.report_month THEN 1 END) AS BIGINT) AS old_child,
       CAST(count(CASE WHEN d.flag_child = 0 AND d.reg_month < m.report_month THEN 1 END) AS BIGINT) AS old_non_child
FROM months m
LEFT JOIN dim d ON d.reg_month <= m.report_month
GROUP BY 1
