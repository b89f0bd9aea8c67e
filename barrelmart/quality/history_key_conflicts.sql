SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
       count(*) AS n_rows, count(DISTINCT precio) AS n_prices, min(precio) AS min_price,
       max(precio) AS max_price, count(DISTINCT precio) > 1 AS is_conflict
FROM {{history_in_years}}
WHERE latitud + longitud IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
