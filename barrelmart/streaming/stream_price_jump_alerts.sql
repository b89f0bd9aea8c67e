SELECT *, lag(fecha_vigencia) OVER series AS previous_time,
       lag(precio) OVER series AS previous_price, precio / lag(precio) OVER series AS ratio
FROM {{station_reports}}
WINDOW series AS (PARTITION BY idempresa, latitud, longitud, idproducto, idtipohorario
                  ORDER BY fecha_vigencia)
QUALIFY precio > 2 * previous_price OR 2 * precio < previous_price
