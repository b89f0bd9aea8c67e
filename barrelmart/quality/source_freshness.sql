WITH newest (source, newest_date) AS (
    SELECT 'produccion_petroleo', max(try_strptime(trim(indice_tiempo), '%Y-%m'))::DATE
    FROM produccion_petroleo
    UNION ALL
    SELECT 'produccion_petroleo_empresa', max(try_strptime(trim(indice_tiempo), '%Y-%m'))::DATE
    FROM produccion_petroleo_empresa
    UNION ALL SELECT 'precios_surtidor', max(fecha_vigencia)::DATE FROM precios_surtidor
    UNION ALL SELECT 'precios_historicos_raw', max(fecha_vigencia)::DATE FROM {{history_in_years}}
    UNION ALL SELECT 'precio_brent', max(fecha) FROM {{stg_brent}})
SELECT *, ((SELECT max(recibido)::DATE FROM entregas) - newest_date)::INT AS lag_days,
       (SELECT count(*) FROM entregas WHERE fuente = source AND estado_http IS DISTINCT FROM 200)
           AS failed_downloads
FROM newest
