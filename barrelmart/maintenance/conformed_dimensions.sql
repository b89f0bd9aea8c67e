WITH prices AS (FROM precios_surtidor UNION ALL BY NAME FROM {{history_in_years}}),
labelled (dimension, member_id, label) AS (
    SELECT 'tipo_horario', idtipohorario, tipohorario FROM prices
    UNION ALL SELECT 'tipo_combustible', idproducto, producto FROM prices
    UNION ALL SELECT 'bandera', idempresabandera, empresabandera FROM precios_surtidor),
counted AS (SELECT *, count(*) AS uses FROM labelled WHERE member_id IS NOT NULL GROUP BY ALL)
SELECT dimension, member_id, first(label ORDER BY label IS NULL, uses DESC, label) AS label,
       count(label) AS n_labels, sum(uses)::BIGINT AS n_rows
FROM counted
GROUP BY dimension, member_id
