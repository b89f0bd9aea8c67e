WITH chosen AS (FROM {{newest_good_deliveries}} WHERE fuente = 'precios_surtidor')
SELECT fields[1] AS indice_tiempo, try_cast(fields[2] AS BIGINT) AS idempresa, fields[3] AS cuit,
       fields[4] AS empresa, fields[5] AS direccion, fields[6] AS localidad,
       fields[7] AS provincia, fields[8] AS region,
       try_cast(fields[9] AS BIGINT) AS idproducto, fields[10] AS producto,
       try_cast(fields[11] AS BIGINT) AS idtipohorario, fields[12] AS tipohorario,
       try_cast(fields[13] AS DOUBLE) AS precio,
       try_cast(fields[14] AS TIMESTAMP) AS fecha_vigencia,
       try_cast(fields[15] AS BIGINT) AS idempresabandera, fields[16] AS empresabandera,
       try_cast(fields[17] AS DOUBLE) AS latitud, try_cast(fields[18] AS DOUBLE) AS longitud,
       fields[19] AS geojson
FROM chosen JOIN {{delivered_fields}} USING (entrega_id)
UNION ALL
SELECT * FROM precios_surtidor WHERE NOT EXISTS (FROM chosen)
