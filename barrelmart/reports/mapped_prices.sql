SELECT * FROM {{stg_precios_surtidor}} WHERE latitud + longitud + precio IS NOT NULL
