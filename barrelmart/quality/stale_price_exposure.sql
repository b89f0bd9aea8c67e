WITH aged AS (
    SELECT idproducto, precio,
           date_diff('month', fecha_vigencia, try_strptime(trim(indice_tiempo), '%Y-%m')) AS age
    FROM {{mapped_prices}})
SELECT idproducto,
       CASE WHEN age < 0 THEN 'future' WHEN age < 2 THEN 'current' WHEN age < 12 THEN 'ageing'
            WHEN age >= 12 THEN 'stale' ELSE 'undated' END AS age_band,
       count(*) AS n_prices, avg(precio) AS mean_price,
       count(*) / sum(count(*)) OVER fuel AS share,
       sum(sum(precio)) OVER fuel / sum(count(*)) OVER fuel AS national_mean_price
FROM aged
GROUP BY idproducto, age_band
WINDOW fuel AS (PARTITION BY idproducto)
