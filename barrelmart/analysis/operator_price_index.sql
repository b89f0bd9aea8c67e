WITH prices AS {{filed_prices}},
national AS (SELECT idproducto, periodo, avg(precio) AS national_mean FROM prices GROUP BY ALL),
operators AS (
    SELECT idempresa, idproducto, periodo, avg(precio) AS mean_price FROM prices GROUP BY ALL)
SELECT operators.*, min(periodo) OVER series AS base_period,
       100 * mean_price / arg_min(mean_price, periodo) OVER series AS price_index,
       100 * national_mean / arg_min(national_mean, periodo) OVER series AS national_index
FROM operators JOIN national USING (idproducto, periodo)
WINDOW series AS (PARTITION BY idempresa, idproducto)
