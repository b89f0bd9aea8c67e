SELECT empresa, count(*) AS n_months,
       CASE WHEN count(*) >= 3 AND var_pop(brent) > 1e-20 AND var_pop(volume_m3_dia) > 1e-20
            THEN corr(volume_m3_dia, brent) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(volume_m3_dia, brent) END AS slope
FROM {{reliable_company_months}} JOIN {{brent_months}} USING (periodo)
GROUP BY empresa
