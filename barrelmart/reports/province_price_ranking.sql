SELECT idproducto, provincia, count(*) AS n_prices, avg(precio) AS mean_price,
       row_number() OVER (PARTITION BY idproducto
                          ORDER BY round(avg(precio), 6) DESC, provincia NULLS LAST)::INT
           AS price_rank
FROM {{mapped_prices}}
GROUP BY idproducto, provincia
