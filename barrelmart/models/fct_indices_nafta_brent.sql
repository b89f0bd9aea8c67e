SELECT periodo, petrol AS precio_promedio_ars_litro, brent AS precio_promedio_usd_barril,
       100 * petrol / first_value(petrol) OVER (ORDER BY periodo) AS indice_nafta,
       100 * brent / first_value(brent) OVER (ORDER BY periodo) AS indice_brent
FROM {{petrol_months}} JOIN {{brent_months}} USING (periodo)
