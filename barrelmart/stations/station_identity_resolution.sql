WITH RECURSIVE positions AS (
    SELECT *, row_number() OVER (ORDER BY idempresa, latitud, longitud) AS id
    FROM (SELECT DISTINCT idempresa, latitud, longitud FROM {{history_in_years}}
          WHERE abs(latitud) <= 90 AND abs(longitud) <= 180)),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM positions a JOIN positions b USING (idempresa)
    WHERE {{haversine_metres}} <= 100),
reachable (id, other) AS (
    SELECT id, id FROM positions
    UNION
    SELECT id, target FROM reachable JOIN links ON source = other),
sites AS (SELECT id, min(other) AS anchor_id, count(*) AS n_positions FROM reachable GROUP BY id)
SELECT own.idempresa, own.latitud, own.longitud, anchor.latitud AS site_latitud,
       anchor.longitud AS site_longitud, n_positions
FROM positions own JOIN sites USING (id) JOIN positions anchor ON anchor.id = anchor_id
