WITH offers AS (
    FROM (SELECT * REPLACE ({{display_cased_province}} AS provincia) FROM precios_surtidor)
    WHERE idtipohorario = 1 AND isfinite(latitud) AND isfinite(longitud) AND isfinite(precio)
      AND precio > 0 AND provincia IS NOT NULL AND localidad IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provincia, localidad, idproducto, idempresa, latitud, longitud
        ORDER BY fecha_vigencia DESC, precio DESC) = 1)
SELECT provincia, localidad, idproducto,
       row_number() OVER (market ORDER BY precio, idempresa, latitud, longitud)::INT AS price_rank,
       idempresa, latitud, longitud, precio, fecha_vigencia, count(*) OVER market AS n_stations
FROM offers
WINDOW market AS (PARTITION BY provincia, localidad, idproducto)
QUALIFY price_rank <= 3
