WITH prices AS (FROM {{history_in_years}} WHERE isfinite(precio)),
medians AS (
    SELECT idproducto, anio, mes, median(precio) FILTER (precio > 0) AS median_price
    FROM prices GROUP BY ALL)
SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia, anio, mes, precio,
       median_price,
       CASE WHEN precio <= 0 THEN 'not_positive' WHEN precio * 4 < median_price THEN 'too_low'
            WHEN precio > median_price * 4 THEN 'too_high' END AS reason
FROM prices JOIN medians USING (idproducto, anio, mes)
WHERE reason IS NOT NULL
