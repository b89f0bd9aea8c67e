-- The key is the same as Spark's for coordinates that both engines print without an exponent.
SELECT md5(concat_ws('-', idempresa, if(latitud = 0, 0, latitud), if(longitud = 0, 0, longitud),
                     idproducto, idtipohorario, fecha_vigencia)
               .replace('nan', 'NaN').replace('inf', 'Infinity')) AS precio_id,
       fecha_vigencia, fecha_vigencia::DATE AS fecha_vigencia_dia,
       * EXCLUDE (fecha_vigencia, indice_tiempo)
FROM {{stg_precios_surtidor}}
WHERE latitud + longitud IS NOT NULL
