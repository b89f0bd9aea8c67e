SELECT date_trunc('month', fecha)::DATE AS periodo, avg(precio_usd_barril) AS brent
FROM {{stg_brent}}
GROUP BY ALL
