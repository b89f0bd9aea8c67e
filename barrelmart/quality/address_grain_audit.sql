SELECT source, idempresa, direccion, count(DISTINCT (latitud, longitud)) AS n_positions,
       count(*) AS n_rows, max(latitud) - min(latitud) AS latitude_span,
       max(longitud) - min(longitud) AS longitude_span
FROM (SELECT 'snapshot' AS source, * FROM precios_surtidor
      UNION ALL BY NAME
      SELECT 'history' AS source, * FROM {{history_in_years}})
WHERE direccion IS NOT NULL AND isfinite(latitud) AND isfinite(longitud)
GROUP BY source, idempresa, direccion
HAVING n_positions > 1
