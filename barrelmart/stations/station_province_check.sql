WITH stations AS (
    SELECT DISTINCT idempresa, latitud, longitud, provincia, jurisdiccion_id AS declared_id
    FROM precios_surtidor LEFT JOIN {{province_matches}} USING (provincia)
    WHERE isfinite(latitud) AND isfinite(longitud)),
edges AS (
    SELECT jurisdiccion_id, unnest(limite) AS a, unnest(limite[2:] || limite[:1]) AS b
    FROM jurisdicciones),
-- A ray to the north crosses the border of an enclosing province an odd number of times.
enclosures AS (
    SELECT latitud, longitud, jurisdiccion_id
    FROM (SELECT DISTINCT latitud, longitud FROM stations) JOIN edges
        ON longitud >= least(a.longitud, b.longitud) AND longitud < greatest(a.longitud, b.longitud)
    WHERE latitud < a.latitud + (b.latitud - a.latitud) * (longitud - a.longitud)
                                / nullif(b.longitud - a.longitud, 0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1),
located AS (
    SELECT stations.*, min(jurisdiccion_id) AS located_id
    FROM stations LEFT JOIN enclosures USING (latitud, longitud)
    GROUP BY ALL)
SELECT *, CASE WHEN located_id IS NULL THEN 'outside' WHEN declared_id IS NULL THEN 'undeclared'
               WHEN declared_id = located_id THEN 'match' ELSE 'mismatch' END AS status
FROM located
