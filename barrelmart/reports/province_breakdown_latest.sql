WITH volumes AS (
    SELECT periodo, provincia, sum(produccion_promedio_dia_m3) AS volume_m3_dia
    FROM {{stg_produccion}}
    GROUP BY periodo, provincia
    QUALIFY dense_rank() OVER (ORDER BY periodo DESC) = 2)
SELECT *, volume_m3_dia / nullif(sum(volume_m3_dia) OVER (), 0) AS share,
       row_number() OVER (ORDER BY volume_m3_dia DESC NULLS LAST, provincia)::INT AS volume_rank
FROM volumes
