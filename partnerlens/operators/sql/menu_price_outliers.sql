WITH s AS (
    SELECT bar, avg(menu_price) AS mu, stddev_samp(menu_price) AS sd
    FROM menu_prices GROUP BY 1
)
SELECT m.bar, m.menu_position, m.menu_price, s.mu, s.sd, (m.menu_price - s.mu) / s.sd AS z
FROM menu_prices m JOIN s ON s.bar = m.bar
WHERE m.menu_price IS NOT NULL AND s.sd IS NOT NULL AND s.sd > 0
  AND abs(m.menu_price - s.mu) > 3 * s.sd
