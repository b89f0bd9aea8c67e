SELECT fuente, entrega_id
FROM {{audit_deliveries}} JOIN entregas USING (entrega_id, fuente)
WHERE status = 'good'
QUALIFY row_number() OVER (PARTITION BY fuente ORDER BY recibido DESC, entrega_id DESC) = 1
