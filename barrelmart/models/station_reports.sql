SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
       max(precio) AS precio
FROM {{history_in_years}}
WHERE isfinite(latitud) AND isfinite(longitud) AND isfinite(precio) AND precio > 0
GROUP BY ALL
