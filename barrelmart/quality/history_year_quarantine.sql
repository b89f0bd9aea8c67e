SELECT idempresa, anio, count(*) AS n_rows,
       count(*) FILTER (year(fecha_vigencia) BETWEEN 2016 AND 2026) AS n_datable,
       operator_rows, count(*) / operator_rows AS share
FROM (SELECT *, count(*) OVER (PARTITION BY idempresa) AS operator_rows FROM precios_historicos_raw)
WHERE anio < 2016 OR anio > 2026
GROUP BY idempresa, anio, operator_rows
