WITH s AS (
    SELECT bar, count(menu_price) AS n, avg(menu_price) AS mu,
           var_samp(menu_price) AS var, stddev_samp(menu_price) AS sd
    FROM menu_prices GROUP BY 1
)
SELECT bar, CAST(n AS BIGINT) AS n, mu, var, sd,
       CASE WHEN mu <> 0 THEN 100 * sd / mu END AS cv_pct,
       CASE WHEN mu <> 0 THEN 100 * sd / mu END > 30 AS is_noisy
FROM s
