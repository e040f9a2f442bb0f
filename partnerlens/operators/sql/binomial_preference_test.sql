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
)
SELECT c.experiment_id, CAST(c.k AS BIGINT) AS k, CAST(c.n AS BIGINT) AS n,
       CASE WHEN c.k = 0 AND c.n > 0 THEN 1.0 ELSE p.p_greater END AS p_greater,
       p.p_two_sided
FROM c LEFT JOIN p ON p.experiment_id = c.experiment_id
