SELECT idempresa, latitud, longitud, idproducto, idtipohorario, fecha_vigencia, precio,
       fecha AS brent_date, precio_usd_barril, (fecha_vigencia::DATE - fecha)::INT AS age_days
FROM {{history_in_years}} ASOF LEFT JOIN {{stg_brent}} ON fecha_vigencia::DATE > fecha
