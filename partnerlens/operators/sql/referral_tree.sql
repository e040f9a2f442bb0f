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
)
SELECT last.id,
       CASE WHEN l.parent IS NULL THEN last.cur END AS root_id,
       CAST(CASE WHEN l.parent IS NULL THEN last.depth END AS INTEGER) AS depth,
       l.parent IS NOT NULL AS in_cycle
FROM last JOIN links l ON l.id = last.cur
