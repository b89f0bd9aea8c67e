SELECT strptime(trim(indice_tiempo), '%Y-%m')::DATE AS periodo, anio, mes, provincia,
       produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
FROM produccion_petroleo
