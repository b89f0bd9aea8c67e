WITH months AS {{reliable_company_months}}
SELECT this.*, this.volume_m3_dia / nullif(earlier.volume_m3_dia, 0) - 1 AS yoy_calendar,
       this.volume_m3_dia / nullif(lag(this.volume_m3_dia, 12) OVER company, 0) - 1 AS yoy_rows
FROM months this LEFT JOIN months earlier
    ON earlier.empresa = this.empresa AND earlier.periodo = this.periodo - INTERVAL 1 YEAR
WINDOW company AS (PARTITION BY this.empresa ORDER BY this.periodo)
