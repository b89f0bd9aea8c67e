WITH reports AS (
    SELECT DISTINCT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia, precio,
                    jurisdiccion_id
    FROM {{history_in_years}} LEFT JOIN {{province_matches}} USING (provincia)
    WHERE isfinite(precio) AND precio > 0)
SELECT fecha_vigencia::DATE AS fecha, jurisdiccion_id, idproducto, count(*) AS n_reports,
       avg(precio) AS mean_price, min(precio) AS min_price, max(precio) AS max_price
FROM reports
GROUP BY ALL
