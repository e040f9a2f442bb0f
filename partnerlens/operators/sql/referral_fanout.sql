WITH dim AS (
    SELECT a.marker, p.marker AS parent_marker,
           CASE WHEN p.marker IS NULL THEN 0 ELSE 1 END AS flag_child
    FROM users u
    JOIN affiliate_infos a ON a.affiliate_id = u.id AND a.internal = 0
    LEFT JOIN affiliate_infos p ON p.affiliate_id = u.parent_id AND p.internal = 0
),
paid AS (
    SELECT marker, internal_id FROM actions
    WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
)
SELECT d.parent_marker,
       CAST(count(DISTINCT d.marker) AS BIGINT) AS children,
       CAST(count(DISTINCT CASE WHEN p.marker IS NOT NULL THEN d.marker END) AS BIGINT) AS active_children,
       CAST(count(DISTINCT p.internal_id) AS BIGINT) AS children_bookings,
       CAST(coalesce(max(pd.flag_child), 0) AS INTEGER) AS parent_is_child
FROM dim d
LEFT JOIN paid p ON p.marker = d.marker
LEFT JOIN dim pd ON pd.marker = d.parent_marker
WHERE d.parent_marker IS NOT NULL
GROUP BY 1
