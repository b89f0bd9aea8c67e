WITH aged AS (
    SELECT *, CASE WHEN min(periodo) OVER () < max(periodo) OVER ()
                   THEN dense_rank() OVER (ORDER BY periodo DESC) END AS age
    FROM {{stg_produccion_empresa}})
SELECT md5(periodo || '-' || empresa) AS produccion_empresa_id, * EXCLUDE (age),
       age = 2 AS es_ultimo_periodo_confiable, age >= 2 AS es_periodo_confiable
FROM aged
