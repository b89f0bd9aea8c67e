WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY idempresa, latitud, longitud, idproducto,
                                              idtipohorario ORDER BY fecha_vigencia)
            - row_number() OVER (PARTITION BY idempresa, latitud, longitud, idproducto,
                                              idtipohorario, precio
                                 ORDER BY fecha_vigencia) AS island
    FROM {{station_reports}}),
streaks AS (
    SELECT * EXCLUDE (fecha_vigencia), min(fecha_vigencia) AS valid_from, count(*) AS n_reports
    FROM islands GROUP BY ALL)
SELECT idempresa, latitud, longitud, idproducto, idtipohorario,
       row_number() OVER series AS streak_id, valid_from, lead(valid_from) OVER series AS valid_to,
       precio, n_reports, precio / lag(precio) OVER series - 1 AS variation
FROM streaks
WINDOW series AS (PARTITION BY idempresa, latitud, longitud, idproducto, idtipohorario
                  ORDER BY valid_from)
