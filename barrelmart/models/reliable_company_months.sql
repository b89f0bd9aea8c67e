SELECT * FROM {{company_months}}
QUALIFY periodo < max(periodo) OVER () AND volume_m3_dia IS NOT NULL
