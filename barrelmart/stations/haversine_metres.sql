-- An expression over the rows a and b.
2 * 6371000 * asin(sqrt(least(1,
    sin(radians(a.latitud - b.latitud) / 2) ** 2
    + cos(radians(a.latitud)) * cos(radians(b.latitud))
      * sin(radians(a.longitud - b.longitud) / 2) ** 2)))
