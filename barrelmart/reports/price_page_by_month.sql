WITH prices AS {{filed_prices}},
members (periodo, idproducto, breakdown, member, precio) AS (
    SELECT periodo, idproducto, 'province', {{display_cased_province}}, precio FROM prices
    UNION ALL SELECT periodo, idproducto, 'brand', empresabandera, precio FROM prices
    UNION ALL SELECT periodo, idproducto, 'national', NULL, precio FROM prices)
SELECT periodo, idproducto, breakdown, member, count(*) AS n_prices, avg(precio) AS mean_price,
       min(precio) AS min_price, max(precio) AS max_price
FROM members
GROUP BY ALL
