SELECT periodo, output AS produccion_nacional_m3_dia, n_provinces,
       avg(output) OVER (ORDER BY periodo RANGE INTERVAL 11 MONTH PRECEDING) AS trend_m3_dia
FROM {{national_months}}
