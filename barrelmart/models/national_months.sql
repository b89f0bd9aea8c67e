SELECT periodo, sum(produccion_promedio_dia_m3) AS output,
       count(DISTINCT provincia) FILTER (produccion_promedio_dia_m3 > 0) AS n_provinces
FROM {{stg_produccion}}
GROUP BY periodo
QUALIFY periodo < max(periodo) OVER ()
