SELECT 'brent_spot' AS indicador, fecha AS as_of, precio_usd_barril AS latest_value,
       NULL::DOUBLE AS yoy_change
FROM {{fct_brent_actual}} WHERE es_ultimo_dato
UNION ALL
SELECT 'brent_mensual', periodo, precio_promedio_usd_barril, variacion_interanual_pct
FROM {{fct_brent_mensual}} WHERE es_ultimo_periodo
UNION ALL
SELECT 'nafta_mensual', periodo, precio_promedio_ars_litro, variacion_interanual_pct
FROM {{fct_nafta_mensual}} WHERE es_ultimo_periodo
