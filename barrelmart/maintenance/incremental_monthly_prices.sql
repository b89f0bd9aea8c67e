SELECT idproducto, date_trunc('month', fecha_vigencia)::DATE AS periodo, count(*) AS n_prices,
       avg(precio) AS mean_price, min(precio) AS min_price, max(precio) AS max_price,
       count(DISTINCT anio) AS n_batches, max(anio) AS last_batch
FROM {{history_in_years}}
WHERE isfinite(precio) AND precio > 0
GROUP BY ALL
