SELECT idempresa, latitud, longitud, date_trunc('month', fecha_vigencia)::DATE AS periodo,
       arg_max(precio, fecha_vigencia) FILTER (idproducto = 2) AS nafta_2,
       arg_max(precio, fecha_vigencia) FILTER (idproducto = 3) AS nafta_3,
       arg_max(precio, fecha_vigencia) FILTER (idproducto = 4) AS gasoil_2,
       arg_max(precio, fecha_vigencia) FILTER (idproducto = 5) AS gasoil_3,
       arg_max(precio, fecha_vigencia) FILTER (idproducto = 6) AS gnc,
       nafta_3 / nafta_2 AS premium_ratio
FROM {{station_reports}}
WHERE idtipohorario = 1 AND idproducto BETWEEN 2 AND 6
GROUP BY idempresa, latitud, longitud, periodo
