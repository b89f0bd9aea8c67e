WITH keyed AS (
    SELECT 'fct_produccion' AS model, produccion_id AS key, produccion_promedio_dia_m3 AS value
    FROM {{fct_produccion}}
    UNION ALL
    SELECT 'fct_produccion_empresa', produccion_empresa_id, produccion_promedio_dia_m3
    FROM {{fct_produccion_empresa}}
    UNION ALL
    SELECT 'fct_precios_surtidor', precio_id, precio FROM {{fct_precios_surtidor}})
SELECT model, key, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) > 1 AS is_conflict
FROM keyed
GROUP BY model, key
HAVING count(*) > 1 OR key IS NULL
