WITH spellings AS (
    SELECT provincia FROM precios_surtidor UNION SELECT provincia FROM precios_historicos_raw)
SELECT provincia, min(jurisdiccion_id) AS jurisdiccion_id,
       arg_min(nombre, jurisdiccion_id) AS nombre
FROM spellings JOIN jurisdicciones
    ON upper(trim(regexp_replace(strip_accents(provincia), '[\s\p{Z}]+', ' ', 'g')))
     = upper(trim(regexp_replace(strip_accents(nombre), '[\s\p{Z}]+', ' ', 'g')))
GROUP BY provincia
