WITH prices AS {{mapped_prices}},
national AS (SELECT idproducto, avg(precio) AS national_mean FROM prices GROUP BY idproducto)
SELECT idproducto, bandera, count(*) AS n_prices, avg(precio) AS mean_price,
       avg(precio) / nullif(national_mean, 0) AS ratio_to_national,
       row_number() OVER (PARTITION BY idproducto
                          ORDER BY round(avg(precio), 6) DESC, bandera NULLS LAST)::INT
           AS price_rank
FROM prices JOIN national USING (idproducto)
GROUP BY idproducto, bandera, national_mean
