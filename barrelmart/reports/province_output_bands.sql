WITH leaders AS (
    SELECT provincia AS leader, volume_rank FROM {{province_breakdown_latest}}
    WHERE volume_rank <= 5)
SELECT periodo, coalesce(volume_rank, 6) AS band, leader AS provincia,
       sum(produccion_promedio_dia_m3) AS volume_m3_dia, volume_m3_dia / nullif(output, 0) AS share
FROM {{stg_produccion}} JOIN {{national_months}} USING (periodo)
LEFT JOIN leaders ON leader = provincia
GROUP BY periodo, volume_rank, leader, output
