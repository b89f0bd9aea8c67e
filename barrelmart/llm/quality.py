"""Quality filters: remove low-quality lines, then reject documents that lost too much text."""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm.frames import (
    bind,
    has_word,
    total,
    text_or_empty,
    with_struct_fields,
    split_words,
)

RULES = ("navigation", "boilerplate", "punctuation")

# Lowercase phrases found in notices, banners and buttons.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?{}~^=]"
_MENU_SEPARATOR = r"[|>»›·•](?!\S)"
_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*+(?!\S)|[。！？]"""
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    max_menu_item_words: int = 4
    max_notice_words: int = 25
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a quality rule and flag which documents to keep.

    Each removed line is attributed to the first rule it fails. *Navigation*: a menu or breadcrumb,
    i.e. short items with two or more separators. *Boilerplate*: a short line containing a
    boilerplate phrase. *Punctuation*: a line with no sentence terminator or too many symbols.

    Adds ``clean_text``, ``n_<rule>_lines`` and ``lost_share``, the fraction of line characters
    removed. Metrics computed on the original text are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by repeated 8-grams). ``base_failed`` flags documents that are too short or too
    repetitive. ``kept`` flags those that pass both checks and stay within ``max_lost_share``.

    This is a single projection of built-in functions, so every row, including duplicates, is
    evaluated independently. Null text is treated as empty: all counts are zero and ``kept`` is
    false. Blank lines are preserved.
    """
    evaluated_lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    docs = with_struct_fields(docs, bind(split_words(text_or_empty()), _token_metrics))
    docs = with_struct_fields(docs, bind(evaluated_lines, _clean_lines))
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    should_keep = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return docs.withColumns({"base_failed": base_failed, "kept": should_keep})


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Tag a line with the first rule it fails. Cheap checks run first to skip most word counts."""
    n_words = F.size(split_words(line))
    n_chars = F.length(line)
    is_navigation = bind(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
        lambda n: (n >= 2) & (n_words - n <= (n + 1) * rules.max_menu_item_words),
    )
    is_short = line.rlike(rf"^\s*+(?:\S++\s*+){{0,{rules.max_notice_words}}}+\z")
    is_boilerplate = is_short & bind(
        F.lower(line),
        lambda lower: reduce(or_, map(lower.contains, rules.phrases), F.lit(False)),
    )
    is_noisy = bind(
        F.regexp_count(line, F.lit(_NOISE)),
        lambda n: (n > 2) & (n > rules.max_noise_share * n_chars),
    )
    failed_rule = (
        F.when(~has_word(line), None)
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )
    return F.struct(
        line.alias("line"), n_chars.alias("chars"), failed_rule.alias("rule")
    )


def _clean_lines(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    retained_share = F.try_divide(total(valid_lines["chars"]), total(lines["chars"]))
    return F.struct(
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES),
        F.coalesce(1 - retained_share, F.lit(0.0)).alias("lost_share"),
    )


def _token_metrics(tokens: Column) -> Column:
    lines_with_words = F.filter(F.split(text_or_empty(), "\n"), has_word)
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL)),
        "n_dup_lines": bind(lines_with_words, _count_duplicates),
        "n_repeat_words": F.when(
            F.size(tokens) > _REPEAT_WINDOW,
            bind(_window_hashes(tokens), _count_repeated_words),
        ).otherwise(0),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(tokens: Column) -> Column:
    """Hash every word 8-gram by combining 2-gram hashes and then 4-gram hashes."""

    def hash_adjacent_windows(windows: Column, width: int) -> Column:
        shifted = F.slice(windows, width + 1, F.size(windows))
        return F.zip_with(windows, shifted, lambda left, right: F.xxhash64(left, right))

    hashes = tokens
    for width in (1, 2, 4):
        hashes = bind(hashes, partial(hash_adjacent_windows, width=width))
    return F.slice(hashes, 1, F.size(tokens) - _REPEAT_WINDOW + 1)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting finds the duplicates in O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(_REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda pos, i: F.least(width, pos - F.get(starts, i - 1))
            )
        )

    indexed = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    n_repeated = bind(
        bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_repeated).otherwise(0)
