WITH months AS {{company_months}},
reported AS (FROM months WHERE volume_m3_dia IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
    FROM months),
totals AS (
    SELECT periodo, count(empresa) AS n_companies, sum(volume_m3_dia) AS total_m3_dia,
           (SELECT max(r.periodo) FROM reported r WHERE r.periodo < calendar.periodo) AS previous
    FROM calendar LEFT JOIN reported USING (periodo)
    GROUP BY calendar.periodo),
dropped AS (
    SELECT totals.periodo, count(*) FILTER (still.empresa IS NULL) AS n_dropped
    FROM totals JOIN reported was ON was.periodo = totals.previous
    LEFT JOIN reported still ON still.periodo = totals.periodo AND still.empresa = was.empresa
    GROUP BY ALL)
SELECT this.periodo, this.n_companies, this.total_m3_dia, n_dropped,
       this.total_m3_dia / nullif(earlier.total_m3_dia, 0) AS ratio_to_previous
FROM totals this LEFT JOIN dropped USING (periodo)
LEFT JOIN totals earlier ON earlier.periodo = this.previous
