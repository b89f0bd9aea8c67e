SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia, precio, provincia,
       jurisdiccion_id, nombre
FROM precios_surtidor LEFT JOIN {{province_matches}} USING (provincia)
