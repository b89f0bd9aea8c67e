SELECT md5(periodo::VARCHAR) AS brent_mensual_id, periodo, brent AS precio_promedio_usd_barril,
       brent / nullif(lag(brent, 12) OVER (ORDER BY periodo), 0) - 1 AS variacion_interanual_pct,
       periodo = max(periodo) OVER () AS es_ultimo_periodo
FROM {{brent_months}}
