WITH chosen AS (FROM {{newest_good_deliveries}} WHERE fuente = 'produccion_petroleo_empresa')
SELECT try_cast(fields[1] AS INT) AS anio, try_cast(fields[2] AS INT) AS mes,
       fields[3] AS indice_tiempo, fields[4] AS empresa,
       try_cast(fields[5] AS DOUBLE) AS produccion_petroleo_promedio_dia_m3
FROM chosen JOIN {{delivered_fields}} USING (entrega_id)
UNION ALL
SELECT * FROM produccion_petroleo_empresa WHERE NOT EXISTS (FROM chosen)
