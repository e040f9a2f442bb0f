WITH c AS (
    SELECT experiment_id, count(outcome) AS n FROM taste_trials GROUP BY 1
),
s AS (
    SELECT experiment_id, n, x FROM c, range(0, n + 1) r(x)
)
SELECT experiment_id, CAST(x AS INTEGER) AS x,
       CASE WHEN n = 0 THEN 1.0
            ELSE exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1) + n * ln(0.5)) END AS pmf
FROM s
