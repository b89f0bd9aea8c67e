SELECT md5(periodo::VARCHAR) AS nafta_mensual_id, periodo, petrol AS precio_promedio_ars_litro,
       petrol / nullif(lag(petrol, 12) OVER (ORDER BY periodo), 0) - 1 AS variacion_interanual_pct,
       periodo = max(periodo) OVER () AS es_ultimo_periodo
FROM {{petrol_months}}
