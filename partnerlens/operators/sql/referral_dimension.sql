SELECT a.marker,
       p.marker AS parent_marker,
       CAST(CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flag_child,
       CAST(a.created_at AS DATE) AS child_reg_date,
       CAST(date_trunc('month', a.created_at) AS DATE) AS child_reg_month,
       CAST(p.created_at AS DATE) AS parent_reg_date
FROM users u
JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
