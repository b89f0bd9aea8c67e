-- The inner levels hide the given tables behind what the run would have loaded.
WITH run AS (SELECT max(marts_as_of) AS run_date FROM {{refresh_run_log}}),
up_to_run AS (FROM entregas WHERE recibido::DATE <= (FROM run))
SELECT name, layer, (FROM run) AS run_date, n_rows, repeated_keys
FROM (
    WITH entregas AS (FROM up_to_run),
    provinces AS MATERIALIZED {{load_province_production}},
    companies AS MATERIALIZED {{load_company_production}},
    prices AS MATERIALIZED {{load_pump_snapshot}},
    quotes AS MATERIALIZED {{load_brent_daily}}
    FROM (
        WITH produccion_petroleo AS (FROM provinces),
        produccion_petroleo_empresa AS (FROM companies),
        precios_surtidor AS (FROM prices),
        precio_brent AS (FROM quotes)
        SELECT name, layer, n_rows, failures AS repeated_keys
        FROM {{rebuild_marts}}
        LEFT JOIN {{check_mart_keys}} ON model = name AND test_name = 'unique'
        UNION ALL SELECT 'produccion_petroleo', 'raw', count(*), NULL FROM provinces
        UNION ALL SELECT 'produccion_petroleo_empresa', 'raw', count(*), NULL FROM companies
        UNION ALL SELECT 'precios_surtidor', 'raw', count(*), NULL FROM prices
        UNION ALL SELECT 'precio_brent', 'raw', count(*), NULL FROM quotes))
