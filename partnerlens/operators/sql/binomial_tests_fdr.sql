WITH c AS (
    SELECT experiment_id, count(CASE WHEN outcome = 1 THEN 1 END) AS k, count(outcome) AS n
    FROM taste_trials GROUP BY 1
),
s AS (
    SELECT experiment_id, k, n, x,
           exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1) + n * ln(0.5)) AS pmf,
           exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + n * ln(0.5)) AS pmf_k
    FROM c, range(0, n + 1) r(x)
    WHERE n >= 1
),
p AS (
    SELECT experiment_id,
           least(sum(CASE WHEN x >= k THEN pmf ELSE 0 END), 1.0) AS p_greater,
           least(sum(CASE WHEN pmf <= pmf_k * (1 + 1e-7) THEN pmf ELSE 0 END), 1.0) AS p_two_sided
    FROM s GROUP BY 1
),
t AS (
    SELECT c.experiment_id, c.k, c.n, p.p_two_sided AS p_value
    FROM c JOIN p ON p.experiment_id = c.experiment_id
),
r AS (
    SELECT *, count(*) OVER () AS m,
           count(*) OVER (ORDER BY p_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rank
    FROM t
),
q AS (
    SELECT *, least(min(p_value * m / last_rank) OVER (ORDER BY p_value DESC
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS q_value
    FROM r
)
SELECT experiment_id, CAST(k AS BIGINT) AS k, CAST(n AS BIGINT) AS n, p_value, q_value,
       q_value <= 0.05 AS significant
FROM q
