WITH volumes (periodo, kind, volume) AS (
    SELECT periodo, CASE WHEN provincia = 'Estado Nacional' THEN 'declared'
                         WHEN provincia IS NOT NULL THEN 'province' END, produccion_promedio_dia_m3
    FROM {{dated_province_output}}
    UNION ALL
    SELECT periodo, 'company', produccion_promedio_dia_m3 FROM {{stg_produccion_empresa}})
SELECT periodo, sum(volume) FILTER (kind = 'province') AS provinces_m3_dia,
       sum(volume) FILTER (kind = 'declared') AS declared_m3_dia,
       sum(volume) FILTER (kind = 'company') AS companies_m3_dia,
       round(declared_m3_dia - provinces_m3_dia, 3) AS declared_gap,
       round(companies_m3_dia - provinces_m3_dia, 3) AS companies_gap
FROM volumes
GROUP BY periodo
