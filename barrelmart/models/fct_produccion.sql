WITH aged AS (
    SELECT *, CASE WHEN min(periodo) OVER () < max(periodo) OVER ()
                   THEN dense_rank() OVER (ORDER BY periodo DESC) END AS age
    FROM {{stg_produccion}})
SELECT md5(periodo || '-' || provincia) AS produccion_id, * EXCLUDE (age),
       age = 2 AS es_ultimo_periodo_confiable, age >= 2 AS es_periodo_confiable,
       produccion_promedio_dia_m3 / sum(produccion_promedio_dia_m3) OVER month AS participacion_pct,
       row_number() OVER (month ORDER BY produccion_promedio_dia_m3 DESC NULLS LAST,
                                         provincia, anio, mes)::INT AS ranking_periodo
FROM aged
WINDOW month AS (PARTITION BY periodo)
