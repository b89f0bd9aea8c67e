WITH in_force AS (
    FROM (SELECT false AS is_new, * FROM precios_surtidor
          UNION ALL SELECT true, * FROM {{load_pump_snapshot}})
    WHERE isfinite(latitud) AND isfinite(longitud) AND isfinite(precio) AND idempresa IS NOT NULL
      AND idproducto IS NOT NULL AND idtipohorario IS NOT NULL AND fecha_vigencia IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_new, idempresa, latitud, longitud, idproducto, idtipohorario
        ORDER BY fecha_vigencia DESC, precio DESC) = 1),
sides AS (
    SELECT idempresa, latitud, longitud, idproducto, idtipohorario,
           max(precio) FILTER (NOT is_new) AS old_price,
           max(fecha_vigencia) FILTER (NOT is_new) AS old_time,
           max(precio) FILTER (is_new) AS new_price, max(fecha_vigencia) FILTER (is_new) AS new_time
    FROM in_force GROUP BY ALL)
SELECT idempresa, latitud, longitud, idproducto, idtipohorario,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
            WHEN old_price <> new_price THEN 'repriced' WHEN old_time <> new_time THEN 'redated'
       END AS change, old_price, old_time, new_price, new_time
FROM sides
WHERE change IS NOT NULL
