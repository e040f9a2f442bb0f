WITH per_order AS (
    SELECT id, marker,
           min(CASE WHEN action_state = 'paid' THEN updated_at END) AS first_paid,
           max(CASE WHEN action_state = 'cancelled' THEN updated_at END) AS last_cancel
    FROM action_log
    WHERE type = 'action' AND action_type = 'booking'
    GROUP BY 1, 2
),
counts AS (
    SELECT marker, count(first_paid) AS n,
           count(CASE WHEN last_cancel >= first_paid THEN 1 END) AS k
    FROM per_order GROUP BY 1
    HAVING count(first_paid) >= 1
),
rate AS (SELECT CAST(sum(k) AS DOUBLE) / sum(n) AS p0 FROM counts),
tails AS (
    SELECT c.marker,
           sum(exp(lgamma(c.n + 1) - lgamma(x + 1) - lgamma(c.n - x + 1)
                   + CASE WHEN x > 0 THEN x * ln(r.p0) ELSE 0 END
                   + CASE WHEN c.n - x > 0 THEN (c.n - x) * ln(1 - r.p0) ELSE 0 END)) AS upper
    FROM counts c, rate r, range(0, c.n + 1) s(x)
    WHERE x >= c.k
    GROUP BY 1
)
SELECT c.marker, CAST(c.k AS BIGINT) AS k, CAST(c.n AS BIGINT) AS n, r.p0,
       CASE WHEN c.k = 0 THEN 1.0 ELSE least(t.upper, 1.0) END AS p_value,
       CASE WHEN c.k = 0 THEN 1.0 ELSE least(t.upper, 1.0) END < 0.01 AS flagged
FROM counts c CROSS JOIN rate r LEFT JOIN tails t ON t.marker = c.marker
