"""Generate a small dataset consisting mostly of edge cases.

Values are sampled from short lists so that ties, duplicates and key collisions are common. All
data is synthetic, including the deliberately malformed text.
"""

import math
import random
from datetime import date, datetime, timedelta

from barrelmart.sources.schemas import BRENT, COMPANY_OUTPUT, PROVINCE_OUTPUT, SNAPSHOT
from tests.support.builders import (
    to_csv_line,
    make_delivery,
    get_csv_header,
    make_jurisdiction_row,
    month_range,
    output,
    make_price_row,
    make_quote_row,
    write_tables,
)

COORDINATES = [
    (-38.5, -62.5),
    (-38.5005, -62.5),
    (-38.5012, -62.5004),
    (-38.51, -62.51),
    (-36.25, -60.75),
    (-62.5, -38.5),
    (0.0, 0.0),
    (-0.0, 0.0),
    (10.0, 179.9999),
    (10.0, -179.9999),
    (90.0, 12.0),
    (90.0, -70.0),
    (123.0, 456.0),
    (None, -62.5),
    (None, None),
]
NON_FINITE_COORDINATES = [(math.nan, -62.5), (-38.5, math.inf)]
PRICES = [
    100.0,
    100.0,
    100.0,
    50.0,
    200.0,
    200.5,
    25.0,
    400.0,
    9000.0,
    0.75,
    0.0,
    -3.0,
    None,
]
PROVINCES = [
    "RIO CLARO",
    "Río Claro",
    "Ri\N{COMBINING ACUTE ACCENT}o Claro",
    " rio   claro ",
    "RIO\tCLARO",
    "PEÑA-ALTA",
    "pena-alta",
    "P.A.",
    "COSTA D'ORO",
    "zona 3a=b`c",
    "",
    None,
]
BRANDS = ["FARO", "FARO", "Faro", "ÑANDÚ", 'EL "SOL", S.A.', "", None]
GEOJSON = [
    '{"type":"Point","coordinates":[-62.5,-38.5]}',
    ' { "coordinates" : [ -62.5000004 , -38.5 ], "crs" : null, "type" : "Point" } ',
    '{"type":"Point","coordinates":[0,0]}',
    '{"type":"Point","coordinates":[-62.5,-38.5]',
    '{"type":"Point","coordinates":[-62.5,-38.5]} trailing',
    '{"type":"Point","coordinates":[-62.5,-38.5,10]}',
    '{"type":"Point","coordinates":["-62.5","-38.5"]}',
    '{"type":"Point","coordinates":[null,-38.5]}',
    '{"type":"point","coordinates":[-62.5,-38.5]}',
    '[{"type":"Point","coordinates":[-62.5,-38.5]}]',
    "{'type':'Point','coordinates':[-62.5,-38.5]}",
    "",
    None,
]
TIMESTAMPS = [
    "2016-01-01 00:00:00",
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "2020-02-29 23:59:59",
    "2020-03-01 00:00:00",
    "2020-03-03 00:00:00",
    "2026-12-31 23:59:59",
    "2015-12-31 23:59:59",
]
VOLUMES = [0.0, 0.0, 12.5, 12.5, 40.25, 1000.0, 77.0, None]
QUOTES = [
    "71.3",
    "71.30",
    " 80 ",
    "6.5e1",
    "+90.",
    ".5",
    "0",
    "-4",
    ".",
    "n/d",
    "",
    "NaN",
    None,
]
JURISDICTIONS = [
    make_jurisdiction_row(
        7, "Río Claro", [(-64, -40), (-61, -40), (-62, -38), (-61, -36), (-64, -36)]
    ),
    make_jurisdiction_row(
        3, "Peña-Alta", [(-63, -39), (-60, -39), (-60, -35), (-63, -35)]
    ),
    make_jurisdiction_row(9, "RIO  CLARO", [(20, 20), (21, 20), (21, 21)]),
]


def _generate_prices(rng, n_rows, coordinates):
    spaced_timestamps = [
        datetime(2019, 10, 1) + timedelta(hours=173 * i) for i in range(80)
    ]
    rows = []
    for _ in range(n_rows):
        latitude, longitude = rng.choice(coordinates)
        rows.append(
            make_price_row(
                rng.choice(rng.choice([TIMESTAMPS, spaced_timestamps])),
                rng.choice(PRICES),
                idempresa=rng.choice([1, 1, 2, -5]),
                latitud=latitude,
                longitud=longitude,
                idproducto=rng.choice([2, 2, 3, 6, 19]),
                producto=rng.choice(["Nafta", "nafta", None]),
                idtipohorario=rng.choice([1, 1, 1, 2, 2, 3]),
                tipohorario=rng.choice(["Diurno", "DIURNO ", None]),
                provincia=rng.choice(PROVINCES),
                localidad=rng.choice(["VILLA SECA", "Villa Seca", None]),
                direccion=rng.choice(
                    ["RUTA 1, KM 5", " C:\\1 ", "dos\nlíneas", "x" * 1500, None]
                ),
                empresabandera=rng.choice(BRANDS),
                idempresabandera=rng.choice([1, 2, None]),
                geojson=rng.choice(GEOJSON),
                indice_tiempo=rng.choice(["2020-12", "2021-1", "s/d"]),
            )
        )
    return rows + rows[:25]


def _generate_history(rng):
    rows = _generate_prices(rng, 4000, COORDINATES + NON_FINITE_COORDINATES)
    wrong_year_rows = [
        {**row, "anio": rng.choice([202, 2027, 6202, 2021])} for row in rows[:120]
    ]
    return [
        *rows,
        *wrong_year_rows,
        make_price_row("2020-05-05 01:02:03.000004", 300.0),
        make_price_row("0202-05-05 10:00:00", anio=202),
        make_price_row("2206-01-01 00:00:00", anio=2026, idproducto=3),
        make_price_row("1987-05-05 10:00:00", anio=2017, idproducto=3),
        make_price_row(idproducto=3, mes=13),
        make_price_row(precio=math.nan, idproducto=3),
        make_price_row(precio=math.inf, idproducto=3),
    ]


def _generate_production_rows(rng, producers):
    months = [month for month in month_range(2019, 30) if month != "2019-07"]
    rows = [
        output(month, "Norte", 500.0 + 7 * i % 40) for i, month in enumerate(months)
    ]
    for _ in range(160):
        month = rng.choice(months)
        raw_month = rng.choice([month, month.replace("-0", "-"), f" {month} "])
        rows.append(output(raw_month, rng.choice(producers), rng.choice(VOLUMES)))
    return [*rows, *rows[:5], output("2018-10", "Norte", None)]


def _generate_quotes(rng):
    days = [date(2018, 1, 1) + timedelta(days=4 * i) for i in range(320)]
    return [
        make_quote_row(day, "." if day.month == 8 else rng.choice(QUOTES))
        for day in days
    ]


def _generate_deliveries(rng):
    valid_line = to_csv_line(SNAPSHOT, make_price_row(geojson=GEOJSON[0]))
    malformed_lines = [
        valid_line[:-1],
        valid_line + ",",
        valid_line.replace("100.0", '"1.234,50"'),
        valid_line.replace("100.0", "1.5d"),
        valid_line.replace("2024-03-05", "2023-02-29"),
        valid_line.replace("FARO", 'FA"RO'),
        f"{valid_line}\n{valid_line}",
        get_csv_header(SNAPSHOT),
        " ",
    ]
    prices = _generate_prices(rng, 200, COORDINATES)
    revised_prices = [{**row, "precio": rng.choice(PRICES)} for row in prices[:100]]
    bom_header = "\N{BYTE ORDER MARK}" + get_csv_header(SNAPSHOT).upper()
    swapped_header = get_csv_header(SNAPSHOT).replace(
        "latitud,longitud", "longitud,latitud"
    )
    return [
        make_delivery(1, SNAPSHOT, "2026-07-20 10:00", prices),
        make_delivery(2, SNAPSHOT, "2026-07-20 10:00", [*revised_prices, "", "," * 18]),
        make_delivery(
            3,
            SNAPSHOT,
            "2026-07-21 10:00",
            [*malformed_lines, *prices[50:]],
            encabezado=bom_header,
        ),
        make_delivery(
            4, SNAPSHOT, "2026-07-22 10:00", [valid_line], encabezado=swapped_header
        ),
        make_delivery(5, SNAPSHOT, "2026-07-23 10:00", [valid_line], estado_http=500),
        make_delivery(6, SNAPSHOT, "2026-07-24 10:00", [valid_line], encabezado=None),
        make_delivery(
            7,
            COMPANY_OUTPUT,
            "2026-07-20 11:00",
            [*_generate_production_rows(rng, ["A", "B, C"]), ",,,,"],
        ),
        make_delivery(
            8, COMPANY_OUTPUT, "2026-07-21 11:00", ["2147483648,1,2020-01,A,1"]
        ),
        make_delivery(
            9,
            PROVINCE_OUTPUT,
            "2026-07-20 12:00",
            ['"+2020",007,"2020-1"," Sur ",.5e1'],
        ),
        make_delivery(
            10,
            PROVINCE_OUTPUT,
            "2026-07-21 12:00",
            ["<p>"],
            encabezado="<!DOCTYPE html>",
        ),
        make_delivery(
            11,
            BRENT,
            "2026-07-19 13:00",
            [*_generate_quotes(rng), '"",""', '2020-02-29,""""'],
        ),
        make_delivery(12, BRENT, "2026-07-20 13:00", estado_http=None, encabezado=None),
        make_delivery(13, BRENT, "2026-07-21 13:00", ["1900-02-29,1"]),
        make_delivery(14, BRENT, "2026-07-25 13:00", ["1,2"], fuente="tipo_de_cambio"),
    ]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        history=_generate_history(rng),
        snapshot=_generate_prices(rng, 900, COORDINATES + NON_FINITE_COORDINATES),
        provinces=_generate_production_rows(
            rng, ["Sur", "sur", "Ñire", "Este", "Oeste", "Estado Nacional", None]
        ),
        companies=_generate_production_rows(
            rng, ["A", "a ", "B, C", "Ñ", "", "Estado Nacional"]
        ),
        brent=_generate_quotes(rng),
        jurisdictions=JURISDICTIONS,
        deliveries=_generate_deliveries(rng),
    )
