WITH spans AS (
    SELECT *, least(lead(fecha_vigencia) OVER series, fecha_vigencia + INTERVAL 90 DAY,
                    date_trunc('month', max(fecha_vigencia) OVER ()) + INTERVAL 1 MONTH) AS until
    FROM {{station_reports}}
    WINDOW series AS (PARTITION BY idempresa, latitud, longitud, idproducto, idtipohorario
                      ORDER BY fecha_vigencia)),
months AS (
    SELECT *, unnest(range(date_trunc('month', fecha_vigencia), until, INTERVAL 1 MONTH)) AS opens
    FROM spans),
pieces AS (
    SELECT *, epoch_us(least(until, opens + INTERVAL 1 MONTH))
              - epoch_us(greatest(fecha_vigencia, opens)) AS duration
    FROM months)
SELECT idproducto, opens::DATE AS periodo, sum(precio * duration) / sum(duration) AS mean_price,
       count(DISTINCT (idempresa, latitud, longitud, idtipohorario)) AS n_series
FROM pieces
GROUP BY ALL
