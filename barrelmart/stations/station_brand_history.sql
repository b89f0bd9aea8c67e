WITH brands AS (
    SELECT idempresa, latitud, longitud, fecha_vigencia, min(empresabandera) AS bandera
    FROM {{history_in_years}}
    WHERE isfinite(latitud) AND isfinite(longitud) AND empresabandera IS NOT NULL
    GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY idempresa, latitud, longitud ORDER BY fecha_vigencia)
            - row_number() OVER (PARTITION BY idempresa, latitud, longitud, bandera
                                 ORDER BY fecha_vigencia) AS island
    FROM brands),
periods AS (
    SELECT * EXCLUDE (fecha_vigencia), min(fecha_vigencia) AS valid_from, count(*) AS n_times
    FROM islands GROUP BY ALL)
SELECT idempresa, latitud, longitud, valid_from, lead(valid_from) OVER station AS valid_to,
       bandera, lag(bandera) OVER station AS previous_bandera, n_times
FROM periods
WINDOW station AS (PARTITION BY idempresa, latitud, longitud ORDER BY valid_from)
