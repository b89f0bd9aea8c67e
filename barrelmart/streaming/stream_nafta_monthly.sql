SELECT periodo, n_prices, precio_promedio_ars_litro, variacion_interanual_pct, es_ultimo_periodo
FROM {{fct_nafta_mensual}} JOIN {{petrol_months}} USING (periodo)
