"""Find and replace text spans using built-in functions. Offsets are in code points."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.llm.frames import bind, total

BYTES_PER_CHAR = 4

_BLOCK = 32


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that spans can be sliced without scanning from the start."""
    return F.encode(text, "UTF-32")


def extract_span(encoded: Column, start: Column, end: Column) -> Column:
    """Extract the code points in ``[start, end)`` from the output of :func:`encode_fixed_width`."""
    start = F.greatest(start, F.lit(0))
    span_bytes = F.substring(
        encoded, BYTES_PER_CHAR * start + 1, BYTES_PER_CHAR * (end - start)
    )
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")


def find_match_spans(text: Column, pattern: Column) -> Column:
    """Return ``start``, exclusive ``end`` and ``value`` for each leftmost non-overlapping match."""

    def locate_matches(matches: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, bind(strides, _running_sums).cast("array<int>"), build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replace_fn(span)``. Spans may overlap."""

    def rebuild_text(ctx: Column) -> Column:
        # With starts and ends sorted separately, unmatched text runs from an end to the next start.
        def build_segment(span: Column, i: Column) -> Column:
            return F.concat(
                extract_span(ctx["chars"], ctx["ends"][i], span["start"]), span["new"]
            )

        suffix = extract_span(
            ctx["chars"], F.element_at(ctx["ends"], -1), F.length(text)
        )
        return F.concat_ws("", F.transform(ctx["spans"], build_segment), suffix)

    def build_replacement(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), replace_fn(span).alias("new"))

    context = F.struct(
        encode_fixed_width(text).alias("chars"),
        F.sort_array(F.transform(spans, build_replacement)).alias("spans"),
        F.sort_array(F.array_append(spans["end"], 0)).alias("ends"),
    )
    return bind(context, rebuild_text)


def _running_sums(numbers: Column) -> Column:
    """Compute prefix sums in blocks, because each array append copies the whole array."""

    def sum_block(block_idx: Column, length: Column | int) -> Column:
        return total(F.slice(numbers, block_idx * _BLOCK + 1, length))

    def compute_prefix_sums(offsets: Column) -> Column:
        def prefix_sum_at(_: Column, i: Column) -> Column:
            block_idx = (i / _BLOCK).cast("int")
            return offsets[block_idx] + sum_block(block_idx, i % _BLOCK + 1)

        return F.transform(numbers, prefix_sum_at)

    block_offsets = F.aggregate(
        F.sequence(F.lit(0), (F.size(numbers) / _BLOCK).cast("int")),
        F.array(F.lit(0).cast("long")),
        lambda acc, idx: F.array_append(
            acc, F.element_at(acc, -1) + sum_block(idx, _BLOCK)
        ),
    )
    return bind(block_offsets, compute_prefix_sums)
