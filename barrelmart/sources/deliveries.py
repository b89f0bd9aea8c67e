"""Read the delivery log and captured lines, and validate deliveries for loading.

A delivery is a full snapshot of one raw table. It is valid if the download succeeded, its header
matches the table's columns and every line conforms to the schema. One invalid line rejects the
whole delivery, because a partial snapshot would silently drop rows in a full refresh.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.csv_grammar import fits_schema, is_header
from barrelmart.sources.csv_files import parse_records
from barrelmart.sources.filesystem import Folder
from barrelmart.sources.schemas import (
    BULK_LINES,
    LINE_TABLE_BY_SOURCE,
    DELIVERIES,
    SCHEMAS,
    SERIES_LINES,
)
from barrelmart.sources.tables import read_table

log = logging.getLogger(__name__)

PAGE_ROWS = 256
NOT_DOWNLOADED = "not_downloaded"
UNKNOWN_SOURCE = "unknown_source"
BAD_HEADER = "bad_header"

# monotonically_increasing_id starts each task's row IDs at a multiple of this value.
_ROW_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Delivery:
    """A download attempt for a raw table, with its rejection reason (:func:`refusal`), if any."""

    entrega_id: int
    table: str
    received: datetime
    header: str | None
    refusal: str | None

    def __str__(self) -> str:
        return f"delivery {self.entrega_id} of {self.table} ({self.received})"


@dataclass(frozen=True)
class LineValidationResult:
    """The result of validating a delivery's lines in a single pass."""

    n_bad_lines: int
    has_line_breaks: bool


def was_downloaded() -> Column:
    """Return a delivery log predicate that is true for successful downloads (HTTP 200)."""
    return F.col("estado_http").eqNullSafe(200)


def refusal() -> Column:
    """Return the rejection reason based on the delivery log alone, or null if there is none."""
    reason = F.when(~was_downloaded(), NOT_DOWNLOADED)
    for table in LINE_TABLE_BY_SOURCE:
        header_error = F.when(~is_header("encabezado", SCHEMAS[table]), BAD_HEADER)
        reason = reason.when(F.col("fuente") == table, header_error)
    return reason.otherwise(UNKNOWN_SOURCE)


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty captured lines from all sources."""
    bulk, series = (
        read_table(spark, data_dir, name) for name in (BULK_LINES, SERIES_LINES)
    )
    return bulk.unionByName(series).filter(F.col("texto") != "")


class DeliveryLog:
    """Reader and validator for the deliveries in a data directory.

    Lines are validated lazily, newest delivery first, so the cost of a load does not grow with the
    number of retained snapshots.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._checks: dict[Delivery, LineValidationResult] = {}

    def newest_first(self, *tables: str) -> Iterator[Delivery]:
        """Yield deliveries of ``tables`` (default: all), newest first, using keyset pagination."""
        log_entries = (
            read_table(self.spark, self.data_dir, DELIVERIES)
            .filter(F.col("fuente").isin(*(tables or LINE_TABLE_BY_SOURCE)))
            .select("entrega_id", "fuente", "recibido", "encabezado", refusal())
        )
        sort_key, remaining = F.struct("recibido", "entrega_id"), log_entries
        while True:
            page = [
                Delivery(*row)
                for row in remaining.orderBy(sort_key.desc()).take(PAGE_ROWS)
            ]
            yield from page
            if len(page) < PAGE_ROWS:
                return
            cursor_ts = (
                F.lit(page[-1].received.isoformat())
                .cast("timestamp_ntz")
                .alias("recibido")
            )
            cursor_id = F.lit(page[-1].entrega_id).cast("long").alias("entrega_id")
            remaining = log_entries.filter(sort_key < F.struct(cursor_ts, cursor_id))

    def lines(self, delivery: Delivery) -> DataFrame:
        """Return the non-empty lines of a delivery."""
        captured = read_table(
            self.spark, self.data_dir, LINE_TABLE_BY_SOURCE[delivery.table]
        )
        return captured.filter(
            (F.col("entrega_id") == delivery.entrega_id) & (F.col("texto") != "")
        )

    def check_lines(self, delivery: Delivery) -> LineValidationResult:
        """Validate every line against the table's schema and cache the result."""
        if delivery not in self._checks:
            text = F.col("texto")
            validation_stats = self.lines(delivery).agg(
                F.count_if(~fits_schema(text, SCHEMAS[delivery.table])),
                F.count_if(text.contains("\n") | text.contains("\r")) > 0,
            )
            self._checks[delivery] = LineValidationResult(*validation_stats.first())
        return self._checks[delivery]

    def is_good(self, delivery: Delivery) -> bool:
        """Return whether the delivery is valid, logging the reason if it is rejected."""
        if delivery.refusal:
            log.warning("%s is refused: %s", delivery, delivery.refusal)
            return False
        n_bad_lines = self.check_lines(delivery).n_bad_lines
        if n_bad_lines:
            log.warning("%s is refused: %d bad lines", delivery, n_bad_lines)
        return not n_bad_lines

    def first_good(self, deliveries: Iterable[Delivery]) -> Delivery | None:
        """Return the first valid delivery without reading the rest, or None if none is valid."""
        return next(filter(self.is_good, deliveries), None)

    def newest_rows(self, table: str) -> DataFrame | None:
        """Parse the table's latest valid delivery without loading it; None if none is valid."""
        delivery = self.first_good(self.newest_first(table))
        return (
            parse_records(self.lines(delivery), "texto", SCHEMAS[table])
            if delivery
            else None
        )


def land(delivery: Delivery, lines: DataFrame, folder: Folder) -> str:
    """Write a delivery as CSV files, each with a header line, and return their path.

    The output appears in ``folder`` as ``<entrega_id>.csv`` only once all files are complete. A
    delivery that has already landed is not rewritten.
    """
    target = f"{delivery.entrega_id}.csv"
    if not folder.exists(target):
        is_first_row_in_file = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
        text = F.concat_ws("\n", F.when(is_first_row_in_file, delivery.header), "texto")
        temp_path = f"draft-{uuid.uuid4().hex}"
        lines.select(text).write.option("maxRecordsPerFile", 0).text(
            folder.path(temp_path)
        )
        folder.rename(temp_path, target)
    return folder.path(target)
