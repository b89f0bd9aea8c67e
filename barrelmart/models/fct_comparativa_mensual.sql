SELECT periodo, max(output) AS produccion_nacional_m3_dia,
       max(brent) AS precio_promedio_usd_barril, max(petrol) AS precio_promedio_ars_litro
FROM ({{national_months}} UNION ALL BY NAME {{brent_months}} UNION ALL BY NAME {{petrol_months}})
GROUP BY periodo
