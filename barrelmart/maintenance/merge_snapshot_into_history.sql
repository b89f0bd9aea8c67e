WITH stored AS (
    SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
           max(precio) AS history_price
    FROM {{history_in_years}}
    WHERE isfinite(latitud) AND isfinite(longitud) AND isfinite(precio) GROUP BY ALL),
incoming AS (
    SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
           max(precio) AS offered
    FROM precios_surtidor
    WHERE isfinite(latitud) AND isfinite(longitud) AND isfinite(precio) GROUP BY ALL)
SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
       coalesce(offered, history_price) AS precio, history_price,
       CASE WHEN offered IS NULL THEN 'kept' WHEN history_price IS NULL THEN 'inserted'
            WHEN offered = history_price THEN 'confirmed' ELSE 'updated' END AS outcome
FROM stored NATURAL FULL JOIN incoming
