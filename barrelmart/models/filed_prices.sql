SELECT *, make_date(anio, mes, 1) AS periodo
FROM {{history_in_years}}
WHERE mes BETWEEN 1 AND 12 AND isfinite(precio) AND precio > 0
