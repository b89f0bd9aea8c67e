WITH good AS (
    SELECT DISTINCT recibido::DATE AS run_date, fuente
    FROM {{audit_deliveries}} JOIN entregas USING (entrega_id, fuente)
    WHERE status = 'good'),
runs AS (
    SELECT run_date,
           bool_and(good.fuente IS NOT NULL OR declared.fuente = 'precio_brent') AS succeeded,
           string_agg(declared.fuente, ',' ORDER BY declared.fuente)
               FILTER (good.fuente IS NULL) AS failed_sources
    FROM (SELECT DISTINCT recibido::DATE AS run_date,
                 unnest((SELECT list(fuente) FROM {{declared_files}})) AS fuente
          FROM entregas) AS declared
    LEFT JOIN good USING (run_date, fuente)
    GROUP BY run_date),
published AS (
    SELECT *, (SELECT max(run_date) FROM runs AS earlier
               WHERE earlier.succeeded AND earlier.run_date <= runs.run_date) AS marts_as_of
    FROM runs),
quoted AS (
    SELECT *, (SELECT max(run_date) FROM good
               WHERE fuente = 'precio_brent' AND good.run_date <= marts_as_of) AS brent_as_of
    FROM published)
SELECT *, (run_date - marts_as_of)::INT AS marts_age_days,
       (run_date - brent_as_of)::INT AS brent_age_days
FROM quoted
