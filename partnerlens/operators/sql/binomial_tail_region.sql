WITH c AS (
    SELECT experiment_id, count(CASE WHEN outcome = 1 THEN 1 END) AS k, count(outcome) AS n
    FROM taste_trials GROUP BY 1
),
s AS (
    SELECT experiment_id, k, n, x,
           CASE WHEN n = 0 THEN 1.0
                ELSE exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1) + n * ln(0.5)) END AS pmf,
           CASE WHEN n = 0 THEN 1.0
                ELSE exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + n * ln(0.5)) END AS pmf_k
    FROM c, range(0, n + 1) r(x)
)
SELECT experiment_id, CAST(x AS INTEGER) AS x, pmf,
       x >= k AS in_tail_greater,
       pmf <= pmf_k * (1 + 1e-7) AS in_tail_two_sided
FROM s
