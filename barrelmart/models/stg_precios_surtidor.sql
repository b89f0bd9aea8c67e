SELECT fecha_vigencia, indice_tiempo, idempresa, cuit, empresa, empresabandera AS bandera,
       direccion, localidad, {{title_cased_province}} AS provincia, region,
       idproducto, producto, idtipohorario, tipohorario, precio, latitud, longitud
FROM precios_surtidor
