SELECT *, min(fecha_vigencia) OVER series AS first_time
FROM {{station_reports}}
WINDOW series AS (PARTITION BY idempresa, latitud, longitud, idproducto, idtipohorario)
QUALIFY fecha_vigencia = max(fecha_vigencia) OVER series
