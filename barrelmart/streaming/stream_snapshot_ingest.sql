WITH sightings AS MATERIALIZED (
    SELECT try_cast(fields[2] AS BIGINT) AS idempresa, try_cast(fields[17] AS DOUBLE) AS latitud,
           try_cast(fields[18] AS DOUBLE) AS longitud, try_cast(fields[9] AS BIGINT) AS idproducto,
           try_cast(fields[11] AS BIGINT) AS idtipohorario,
           try_cast(fields[14] AS TIMESTAMP) AS fecha_vigencia,
           try_cast(fields[13] AS DOUBLE) AS precio, entrega_id, recibido
    FROM {{checked_lines}} JOIN entregas USING (entrega_id)
    JOIN {{audit_deliveries}} USING (entrega_id, fuente)
    WHERE fuente = 'precios_surtidor' AND status IN ('good', 'bad_lines') AND fits)
SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia,
       first(precio ORDER BY recibido DESC, precio DESC NULLS LAST) AS precio,
       min(recibido) AS first_seen, max(recibido) AS last_seen,
       count(DISTINCT entrega_id) AS n_deliveries
FROM sightings
WHERE COLUMNS(* EXCLUDE (precio)) IS NOT NULL
GROUP BY ALL
