WITH offers AS (
    FROM {{stg_precios_surtidor}}
    WHERE idtipohorario = 1 AND idproducto BETWEEN 2 AND 6 AND isfinite(precio) AND precio > 0
      AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0)),
labels AS (
    SELECT idempresa, latitud, longitud, fecha_vigencia AS last_report,
           bandera, direccion, localidad
    FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY idempresa, latitud, longitud
        ORDER BY fecha_vigencia DESC, bandera DESC NULLS LAST, direccion DESC NULLS LAST,
                 localidad DESC NULLS LAST) = 1),
in_force AS (
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY idempresa, latitud, longitud, idproducto
                               ORDER BY fecha_vigencia DESC, precio DESC) = 1)
SELECT labels.*,
       max(precio) FILTER (idproducto = 2) AS nafta_2,
       max(precio) FILTER (idproducto = 3) AS nafta_3,
       max(precio) FILTER (idproducto = 4) AS gasoil_2,
       max(precio) FILTER (idproducto = 5) AS gasoil_3,
       max(precio) FILTER (idproducto = 6) AS gnc
FROM labels JOIN in_force USING (idempresa, latitud, longitud)
GROUP BY ALL
