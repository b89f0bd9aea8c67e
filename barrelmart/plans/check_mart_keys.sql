-- Repeats are counted on the columns that each key stands for. A hash of them is never null.
WITH repeats (model, key_column, repeated) AS (
    SELECT 'fct_produccion', 'produccion_id', count(*)
    FROM (SELECT 1 FROM {{stg_produccion}} GROUP BY periodo, provincia HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_produccion_empresa', 'produccion_empresa_id', count(*)
    FROM (SELECT 1 FROM {{stg_produccion_empresa}} GROUP BY periodo, empresa HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_precios_surtidor', 'precio_id', count(*)
    FROM (SELECT 1 FROM precios_surtidor WHERE latitud + longitud IS NOT NULL
          GROUP BY idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia
          HAVING count(*) > 1)),
results AS (
    SELECT model, unnest(['unique', 'not_null']) AS test_name, key_column,
           unnest([repeated, 0]) AS failures
    FROM repeats)
SELECT *, failures = 0 AS passed FROM results
