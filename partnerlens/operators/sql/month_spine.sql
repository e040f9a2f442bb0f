SELECT DISTINCT CAST(date_trunc('month', pdate) AS DATE) AS report_month
FROM all_dates
WHERE pdate BETWEEN DATE '2014-01-01' AND DATE '2020-11-30'
