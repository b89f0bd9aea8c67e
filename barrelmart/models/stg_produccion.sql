SELECT * FROM {{dated_province_output}} WHERE provincia <> 'Estado Nacional'
