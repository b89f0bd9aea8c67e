SELECT periodo, empresa, volume_m3_dia,
       volume_m3_dia / nullif(sum(volume_m3_dia) OVER month, 0) AS share,
       (row_number() OVER ranking)::INT AS volume_rank,
       sum(volume_m3_dia) OVER ranking / nullif(sum(volume_m3_dia) OVER month, 0)
           AS cumulative_share
FROM {{reliable_company_months}}
WINDOW month AS (PARTITION BY periodo),
       ranking AS (PARTITION BY periodo ORDER BY round(volume_m3_dia, 6) DESC, empresa)
