WITH months AS (
    SELECT provincia, idproducto, periodo, count(*) AS n_prices, avg(precio) AS mean_price
    FROM (SELECT * REPLACE ({{display_cased_province}} AS provincia) FROM {{filed_prices}})
    GROUP BY ALL)
SELECT this.*, this.mean_price / earlier.mean_price - 1 AS yoy_change,
       this.periodo = max(this.periodo) OVER (PARTITION BY this.provincia, this.idproducto)
           AS es_ultimo_periodo
FROM months this LEFT JOIN months earlier
    ON earlier.provincia IS NOT DISTINCT FROM this.provincia
   AND earlier.idproducto = this.idproducto AND earlier.periodo = this.periodo - INTERVAL 1 YEAR
