SELECT bar,
       CASE WHEN avg(menu_price) <> 0 THEN 100 * stddev_samp(menu_price) / avg(menu_price) END AS cv_pct
FROM menu_prices GROUP BY 1
