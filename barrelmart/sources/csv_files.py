"""CSV readers that enforce a declared schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelmart import settings
from barrelmart.functions.csv_grammar import (
    FILE_VALUE_PATTERNS,
    parse_string_fields,
    fits_schema,
    is_header,
    is_record,
)
from barrelmart.operators.ordered import scan_in_order
from barrelmart.workspace import broadcast_if_within_limit, checkpoint

# Spark's default escape character is the backslash; RFC 4180 doubles the quote instead.
RFC_4180 = {"escape": '"', "encoding": "UTF-8"}

# A quoted field that stays open beyond this size is assumed to indicate a truncated file.
MAX_FIELD_BYTES = 64 << 20


class LoadFailed(Exception):
    """Raised when a file cannot be loaded. The target table is left unchanged."""


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    """Read typed rows from CSV files whose records were validated before being written.

    ``multi_line`` allows line breaks inside quoted fields, but limits reads to one task per file.
    """
    # A cluster that ignores corrupt files would otherwise return an empty table on a header mismatch.
    return spark.read.options(**RFC_4180, ignoreCorruptFiles=False).csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        multiLine=multi_line,
    )


def read_csv_strictly(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read typed CSV rows. Writing them fails on an invalid header, field count, quote or value.

    Even a single large file with multiline quoted fields is read in parallel. A line with an odd
    number of quotes, an *edge*, opens or closes such a field. A first pass builds an edge bitmask
    per 64-line block, so only the lines of multiline records are shuffled for reassembly.
    """
    lines = _read_numbered_lines(spark, path)
    blocks = _find_header_and_multiline_blocks(lines)
    n_blocks, n_edges = _require_closed_quotes(blocks, path)

    line_id = F.col("place")
    prior_edges = F.col("edges")
    prior_edges_in_block = F.bit_count(
        F.expr("edge_bits & ~shiftleft(-1L, int(place & 63))")
    )
    lines = (
        lines.join(
            broadcast_if_within_limit(blocks, n_blocks),
            ["file", "split_start", "block"],
            "left",
        )
        .withColumn(
            "edges", F.coalesce(F.col("edges_before") + prior_edges_in_block, F.lit(0))
        )
        .withColumn("is_header", line_id.eqNullSafe(F.col("header_place")))
    )
    records = lines.select("file", "is_header", "value")
    if n_edges:
        is_fragment = (F.col("is_edge") | (prior_edges % 2 == 1)) & ~F.col("is_header")
        single_line_records = lines.filter(~is_fragment).select(*records.columns)
        records = single_line_records.unionByName(
            _reassemble_multiline_records(lines.filter(is_fragment))
        )
    return parse_records(_validate_records(records, schema), "record", schema)


def parse_records(lines: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a column of CSV records into typed rows. The records must already match the schema."""
    parsed = lines.select(parse_string_fields(column, schema).alias("fields"))
    typed_cols = (
        F.col("fields")[field.name].cast(field.dataType).alias(field.name)
        for field in schema
    )
    # With a plain projection, predicate pushdown would repeat the parsing in each filter condition.
    return parsed.select(F.inline(F.array(F.struct(*typed_cols))))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    try:
        lines = spark.read.option("ignoreCorruptFiles", False).text(path, lineSep="\n")
    except AnalysisException as error:
        raise LoadFailed(f"{path} cannot be read: {error}") from error
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        (n_quotes % 2 == 1).alias("is_edge"),
    ).withColumn("block", F.shiftright("place", 6))


def _find_header_and_multiline_blocks(lines: DataFrame) -> DataFrame:
    """Return the blocks that contain a header or part of a multiline record."""
    blocks = lines.groupBy("file", "split_start", "block").agg(
        F.expr("bit_or(shiftleft(bigint(is_edge), int(place & 63)))").alias(
            "edge_bits"
        ),
        F.min("place").alias("header_place"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    observation = Observation()
    metrics = F.count("*").alias("n_blocks"), F.bit_or("edge_bits").alias("any_edges")
    blocks = checkpoint(blocks.observe(observation, *metrics))
    if not observation.get["any_edges"]:
        first_block = F.min(
            F.struct("split_start", "block", "edge_bits", "header_place", "bytes")
        )
        header_blocks = blocks.groupBy("file").agg(first_block.alias("first"))
        return checkpoint(
            header_blocks.select("file", "first.*", F.lit(0).alias("edges_before"))
        )

    should_split = observation.get["n_blocks"] > settings.SMALL_GROUP_ROWS.get(
        lines.sparkSession
    )
    edges_in_block = F.bit_count("edge_bits")
    is_first = F.col("number") == 1
    running_sums = {"number": F.lit(1), "edges_before": edges_in_block}
    return checkpoint(
        scan_in_order(
            blocks,
            ["file"],
            ["split_start", "block"],
            split=should_split,
            running=running_sums,
        )
        .withColumn("edges_before", F.col("edges_before") - edges_in_block)
        .withColumn("header_place", F.when(is_first, F.col("header_place")))
        .filter(is_first | (edges_in_block > 0) | (F.col("edges_before") % 2 == 1))
    )


def _require_closed_quotes(blocks: DataFrame, path: str) -> tuple[int, int]:
    """Return the block and edge counts. Raises ``LoadFailed`` on empty input or an unclosed quote."""
    is_inside_field = (F.col("edge_bits") == 0) & (F.col("edges_before") % 2 == 1)
    is_truncated = (F.col("edges") % 2 == 1) | (F.col("bytes") > MAX_FIELD_BYTES)
    # Blocks inside the same field form one group. A file's other blocks, with all edges, form another.
    n_blocks, n_edges, truncated_file = (
        blocks.groupBy(
            "file", F.when(is_inside_field, F.col("edges_before")).alias("field")
        )
        .agg(
            F.count("*").alias("blocks"),
            F.sum(F.bit_count("edge_bits")).alias("edges"),
            F.sum(F.when(is_inside_field, F.col("bytes"))).alias("bytes"),
        )
        .agg(
            F.sum("blocks"), F.sum("edges"), F.min(F.when(is_truncated, F.col("file")))
        )
        .first()
    )
    if not n_blocks:
        raise LoadFailed(f"{path} is empty")
    if truncated_file:
        raise LoadFailed(
            f"{truncated_file} has a stray quote or is cut off inside a field"
        )
    return n_blocks, n_edges


def _reassemble_multiline_records(fragments: DataFrame) -> DataFrame:
    """Concatenate line fragments into multiline records. Malformed lines fail before aggregation."""
    value = F.col("value")
    starts_in_quotes = F.col("edges") % 2 == 1
    ends_in_quotes = starts_in_quotes != F.col("is_edge")
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), value, F.when(ends_in_quotes, '"')
    )
    value = F.when(is_record(_strip_trailing_cr(balanced_line)), value).otherwise(
        _raise_line_error("bad quoting", value)
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_start", "place", value.alias("value")))
    )
    return (
        fragments.groupBy("file", "is_header", F.shiftright("edges", 1).alias("number"))
        .agg(F.array_join(sorted_fragments["value"], "\n").alias("value"))
        .drop("number")
    )


def _validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each ``record`` except headers and empty lines. Invalid headers or records fail the job."""
    record = F.col("record")
    stripped_line = _strip_trailing_cr(F.col("value"))
    is_data = (
        F.when(~F.col("is_header"), record != "")
        .when(is_header(F.replace(record, F.lit('"')), schema), False)
        .otherwise(_raise_line_error("wrong header", record))
    )
    valid_record = F.when(fits_schema(record, schema, FILE_VALUE_PATTERNS), record)
    valid_record = valid_record.otherwise(_raise_line_error("bad record", record))
    return (
        records.withColumn("record", stripped_line)
        .filter(is_data)
        .select(valid_record.alias("record"))
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _raise_line_error(reason: str, line: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"{reason} in "), "file", F.lit(": "), line.substr(1, 500))
    )
