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
)
SELECT CAST(m.report_month AS DATE) AS report_date, CAST(d.reg_month AS DATE) AS child_reg_month,
       CAST(d.flag_child AS INTEGER) AS flag_child,
       CAST(datediff('month', d.reg_month, m.report_month) + 1 AS INTEGER) AS number_of_months,
       d.marker
FROM dim d JOIN months m ON m.report_month >= d.reg_month
