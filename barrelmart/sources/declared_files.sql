-- One letter per column: int, bigint, floating point, date, time or string.
FROM (VALUES
    ('produccion_petroleo', 'iissf',
     'anio,mes,indice_tiempo,provincia,produccion_petroleo_promedio_dia_m3'),
    ('produccion_petroleo_empresa', 'iissf',
     'anio,mes,indice_tiempo,empresa,produccion_petroleo_promedio_dia_m3'),
    ('precios_surtidor', 'sbssssssbsbsftbsffs',
     'indice_tiempo,idempresa,cuit,empresa,direccion,localidad,provincia,region,idproducto,'
     || 'producto,idtipohorario,tipohorario,precio,fecha_vigencia,idempresabandera,'
     || 'empresabandera,latitud,longitud,geojson'),
    ('precio_brent', 'ds', 'observation_date,dcoilbrenteu')
) AS declared (fuente, types, header)
