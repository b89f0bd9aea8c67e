SELECT idproducto, first(producto ORDER BY producto IS NULL, uses DESC, producto) AS producto,
       count(*) AS n_prices, count(DISTINCT (idempresa, latitud, longitud)) AS n_stations,
       avg(precio) AS mean_price, min(precio) AS min_price, max(precio) AS max_price
FROM (SELECT *, count(*) OVER (PARTITION BY idproducto, producto) AS uses FROM {{mapped_prices}})
GROUP BY idproducto
