SELECT periodo, output AS produccion_nacional_m3_dia, brent AS precio_promedio_usd_barril,
       100 * output / first_value(output) OVER (ORDER BY periodo) AS indice_produccion,
       100 * brent / first_value(brent) OVER (ORDER BY periodo) AS indice_brent
FROM {{national_months}} JOIN {{brent_months}} USING (periodo)
WHERE output IS NOT NULL
