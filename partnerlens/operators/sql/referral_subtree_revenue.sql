WITH RECURSIVE links AS (
    SELECT u.id,
           CASE WHEN p.id IS NOT NULL AND u.parent_id <> u.id THEN u.parent_id END AS parent
    FROM users u LEFT JOIN users p ON p.id = u.parent_id
),
walk(id, cur, depth, path) AS (
    SELECT id, id, 0, [id] FROM links
    UNION ALL
    SELECT w.id, l.parent, w.depth + 1, list_append(w.path, l.parent)
    FROM walk w JOIN links l ON l.id = w.cur
    WHERE l.parent IS NOT NULL AND NOT list_contains(w.path, l.parent)
),
last AS (
    SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id
),
tree AS (
    SELECT last.id, last.cur AS root_id, last.depth
    FROM last JOIN links l ON l.id = last.cur
    WHERE l.parent IS NULL AND last.depth >= 1
),
under AS (
    SELECT t.root_id, t.id, t.depth, a.marker
    FROM tree t LEFT JOIN affiliate_infos a ON a.affiliate_id = t.id
),
paid AS (
    SELECT marker, internal_id,
           CAST(coalesce(action_profit, 0) AS DECIMAL(20,0)) * rate_usd * 0.01 AS revenue
    FROM actions WHERE type = 'action' AND action_type = 'booking' AND action_state = 'paid'
),
money AS (
    SELECT u.root_id, count(DISTINCT p.internal_id) AS bookings, sum(p.revenue) AS revenue
    FROM under u JOIN paid p ON p.marker = u.marker
    GROUP BY 1
)
SELECT u.root_id,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(max(u.depth) AS INTEGER) AS max_depth,
       CAST(count(u.marker) AS BIGINT) AS affiliates,
       CAST(coalesce(any_value(m.bookings), 0) AS BIGINT) AS bookings,
       CAST(coalesce(any_value(m.revenue), 0) AS DECIMAL(38,10)) AS revenue
FROM under u LEFT JOIN money m ON m.root_id = u.root_id
GROUP BY 1
