"""Names and explicit schemas of the input tables.

Schema inference is avoided: it would read ``2025-01`` as a timestamp, and a single ``.`` would turn
a price column into strings.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROVINCE_OUTPUT = "produccion_petroleo"
COMPANY_OUTPUT = "produccion_petroleo_empresa"
SNAPSHOT = "precios_surtidor"
HISTORY = "precios_historicos_raw"
BRENT = "precio_brent"
JURISDICTIONS = "jurisdicciones"
DELIVERIES = "entregas"
BULK_LINES = "lineas_csv"
SERIES_LINES = "lineas_series"

# Maps each raw table downloaded on weekdays to the table that stores its captured lines.
LINE_TABLE_BY_SOURCE = {
    PROVINCE_OUTPUT: SERIES_LINES,
    COMPANY_OUTPUT: BULK_LINES,
    SNAPSHOT: BULK_LINES,
    BRENT: SERIES_LINES,
}


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    PROVINCE_OUTPUT: _build_schema(
        anio=IntegerType(),
        mes=IntegerType(),
        indice_tiempo=StringType(),
        provincia=StringType(),
        produccion_petroleo_promedio_dia_m3=DoubleType(),
    ),
    COMPANY_OUTPUT: _build_schema(
        anio=IntegerType(),
        mes=IntegerType(),
        indice_tiempo=StringType(),
        empresa=StringType(),
        produccion_petroleo_promedio_dia_m3=DoubleType(),
    ),
    SNAPSHOT: _build_schema(
        indice_tiempo=StringType(),
        idempresa=LongType(),
        cuit=StringType(),
        empresa=StringType(),
        direccion=StringType(),
        localidad=StringType(),
        provincia=StringType(),
        region=StringType(),
        idproducto=LongType(),
        producto=StringType(),
        idtipohorario=LongType(),
        tipohorario=StringType(),
        precio=DoubleType(),
        fecha_vigencia=TimestampNTZType(),
        idempresabandera=LongType(),
        empresabandera=StringType(),
        latitud=DoubleType(),
        longitud=DoubleType(),
        geojson=StringType(),
    ),
    HISTORY: _build_schema(
        idempresa=LongType(),
        empresa=StringType(),
        empresabandera=StringType(),
        direccion=StringType(),
        localidad=StringType(),
        provincia=StringType(),
        idproducto=LongType(),
        producto=StringType(),
        idtipohorario=LongType(),
        tipohorario=StringType(),
        precio=DoubleType(),
        fecha_vigencia=TimestampNTZType(),
        anio=IntegerType(),
        mes=IntegerType(),
        latitud=DoubleType(),
        longitud=DoubleType(),
    ),
    BRENT: _build_schema(observation_date=DateType(), dcoilbrenteu=StringType()),
    JURISDICTIONS: _build_schema(
        jurisdiccion_id=LongType(),
        nombre=StringType(),
        limite=ArrayType(_build_schema(longitud=DoubleType(), latitud=DoubleType())),
    ),
    DELIVERIES: _build_schema(
        entrega_id=LongType(),
        fuente=StringType(),
        recibido=TimestampNTZType(),
        estado_http=IntegerType(),
        encabezado=StringType(),
    ),
    BULK_LINES: _build_schema(
        linea_id=LongType(), entrega_id=LongType(), texto=StringType()
    ),
    SERIES_LINES: _build_schema(
        linea_id=LongType(), entrega_id=LongType(), texto=StringType()
    ),
}
