"""Row builders with realistic defaults, so tests only specify the relevant fields.

All names, addresses and tax IDs are fictitious.
"""

import csv
import io
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barrelmart.sources import schemas


def make_price_row(time="2024-03-05 10:00:00", precio=100.0, **overrides):
    """Build a history or snapshot row, deriving the year and month columns from ``time``."""
    timestamp = datetime.fromisoformat(str(time))
    return {
        "indice_tiempo": "2026-07",
        "idempresa": 1,
        "cuit": "00-00000000-0",
        "empresa": "SURTIDORA S.A.",
        "idempresabandera": 1,
        "empresabandera": "FARO",
        "direccion": "RUTA 1 KM 5",
        "localidad": "VILLA SECA",
        "provincia": "RIO CLARO",
        "region": "SUR",
        "idproducto": 2,
        "producto": "Nafta",
        "idtipohorario": 1,
        "tipohorario": "Diurno",
        "precio": precio,
        "fecha_vigencia": timestamp,
        "anio": timestamp.year,
        "mes": timestamp.month,
        "latitud": -38.5,
        "longitud": -62.5,
        "geojson": None,
        **overrides,
    }


def output(month, producer, volume, **overrides):
    """Build an oil production row for a province or company."""
    return {
        "anio": 2020,
        "mes": 1,
        "indice_tiempo": month,
        "provincia": producer,
        "empresa": producer,
        "produccion_petroleo_promedio_dia_m3": volume,
        **overrides,
    }


def make_quote_row(day, raw_price):
    return {"observation_date": date.fromisoformat(str(day)), "dcoilbrenteu": raw_price}


def make_jurisdiction_row(number, name, vertices=((0, 0), (1, 0), (0, 1))):
    """Build a jurisdiction row with a boundary polygon of ``(longitude, latitude)`` vertices."""
    ring = [
        {"longitud": float(x), "latitud": float(y)} for x, y in (*vertices, vertices[0])
    ]
    return {"jurisdiccion_id": number, "nombre": name, "limite": ring}


def month_range(start_year, n_months):
    """Return consecutive months as ``YYYY-MM``, starting in January of ``start_year``."""
    return [
        f"{start_year + offset // 12}-{offset % 12 + 1:02d}"
        for offset in range(n_months)
    ]


def get_csv_header(table):
    return ",".join(schemas.SCHEMAS[table].names)


def to_csv_line(table, row):
    """Serialize a row as an RFC 4180 record in the table's column order."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([row[name] for name in schemas.SCHEMAS[table].names])
    return buffer.getvalue().removesuffix("\r\n")


def make_delivery(number, table, received_at, lines=(), **overrides):
    """Build a successful delivery. ``lines`` holds rows to serialize or strings to use verbatim."""
    return {
        "entrega_id": number,
        "fuente": table,
        "recibido": datetime.fromisoformat(received_at),
        "estado_http": 200,
        "encabezado": get_csv_header(table),
        "lines": [
            line if isinstance(line, str) else to_csv_line(table, line)
            for line in lines
        ],
        **overrides,
    }


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.SCHEMAS[table])), path
    )


def write_tables(
    data_dir,
    history=(),
    snapshot=(),
    provinces=(),
    companies=(),
    brent=(),
    jurisdictions=(),
    deliveries=(),
):
    """Write all input tables to ``data_dir`` and return its path."""
    rows_by_table = {
        schemas.HISTORY: history,
        schemas.SNAPSHOT: snapshot,
        schemas.PROVINCE_OUTPUT: provinces,
        schemas.COMPANY_OUTPUT: companies,
        schemas.BRENT: brent,
        schemas.JURISDICTIONS: jurisdictions,
        schemas.DELIVERIES: deliveries,
        schemas.BULK_LINES: [],
        schemas.SERIES_LINES: [],
    }
    line_ids = count(1)
    for delivery in deliveries:
        rows_by_table[
            schemas.LINE_TABLE_BY_SOURCE.get(delivery["fuente"], schemas.BULK_LINES)
        ] += [
            {
                "linea_id": next(line_ids),
                "entrega_id": delivery["entrega_id"],
                "texto": line,
            }
            for line in delivery["lines"]
        ]
    for table, rows in rows_by_table.items():
        write_parquet(Path(data_dir) / f"{table}.parquet", table, rows)
    return str(data_dir)
