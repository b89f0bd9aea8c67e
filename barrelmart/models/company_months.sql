SELECT empresa, periodo, sum(produccion_promedio_dia_m3) AS volume_m3_dia
FROM {{stg_produccion_empresa}}
GROUP BY ALL
