SELECT strptime(trim(indice_tiempo), '%Y-%m')::DATE AS periodo, anio, mes, empresa,
       produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
FROM produccion_petroleo_empresa
