WITH chosen AS (FROM {{newest_good_deliveries}} WHERE fuente = 'precio_brent')
SELECT try_cast(fields[1] AS DATE) AS observation_date, fields[2] AS dcoilbrenteu
FROM chosen JOIN {{delivered_fields}} USING (entrega_id)
UNION ALL
SELECT * FROM precio_brent WHERE NOT EXISTS (FROM chosen)
