SELECT * REPLACE ({{title_cased_province}} AS provincia) RENAME (empresabandera AS bandera)
FROM {{history_in_years}}
