WITH offers AS (
    SELECT idempresa, latitud, longitud, idproducto,
           first(precio ORDER BY fecha_vigencia DESC, precio DESC) AS precio
    FROM precios_surtidor
    WHERE idtipohorario = 1 AND isfinite(precio) AND precio > 0
      AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0)
    GROUP BY ALL),
rivals AS (
    SELECT a.*, b.precio AS rival_price
    FROM offers a JOIN offers b ON a.idproducto = b.idproducto AND a.idempresa <> b.idempresa
    WHERE {{haversine_metres}} <= 2000)
SELECT offers.*, count(rival_price) AS n_rivals, min(rival_price) AS rival_min_price,
       avg(rival_price) AS rival_mean_price
FROM offers NATURAL LEFT JOIN rivals
GROUP BY ALL
