SELECT count(*) AS n_months,
       if(var_pop(brent) > 1e-20 AND var_pop(output) > 1e-20, corr(output, brent), NULL)
           AS correlation,
       if(var_pop(brent) > 1e-20, regr_slope(output, brent), NULL) AS slope,
       if(var_pop(brent) > 1e-20, regr_intercept(output, brent), NULL) AS intercept
FROM {{national_months}} JOIN {{brent_months}} USING (periodo)
WHERE output IS NOT NULL
