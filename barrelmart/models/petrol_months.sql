SELECT make_date(anio, mes, 1) AS periodo, avg(precio) AS petrol, count(precio) AS n_prices
FROM {{history_in_years}}
WHERE idproducto = 2
GROUP BY anio, mes
