SELECT bar, CAST(count(menu_price) AS BIGINT) AS n,
       avg(menu_price) AS mu, var_samp(menu_price) AS var, stddev_samp(menu_price) AS sd
FROM menu_prices GROUP BY 1
