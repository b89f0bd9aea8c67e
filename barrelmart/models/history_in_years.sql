SELECT * FROM precios_historicos_raw WHERE anio >= 2016 AND anio <= 2026
