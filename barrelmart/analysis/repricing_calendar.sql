SELECT valid_from::DATE AS fecha, idproducto,
       count(*) FILTER (variation > 0) AS n_raised, count(*) FILTER (variation < 0) AS n_cut,
       count(DISTINCT idempresa) AS n_operators,
       exp(avg(ln(precio) - ln(previous_price))) - 1 AS typical_change
FROM (SELECT *, lag(precio) OVER (PARTITION BY idempresa, latitud, longitud, idproducto,
                                               idtipohorario ORDER BY streak_id) AS previous_price
      FROM {{pump_price_streaks}})
WHERE streak_id > 1
GROUP BY ALL
