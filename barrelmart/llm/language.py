"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A text is greedily parsed into the longest phrases found in a language's sample. With c phrases and
a sample of n bytes, c * log2(n) estimates the bits needed to encode the text under that language.
"""

from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelmart.llm import arrays
from barrelmart.llm.frames import row_key, with_struct_fields
from barrelmart.llm.suffix_automaton import Blocks, SuffixAutomaton
from barrelmart.workspace import broadcast_if_small

UNDETERMINED = "und"

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_EDGE_COLUMNS = ("source", "symbol", "target")
_AUTOMATON_SCHEMA = (
    "lang string, size int, source array<int>, symbol array<int>, target array<int>"
)


def fit_languages(
    docs: DataFrame, sample_docs: int = 1000, sample_bytes: int = 100_000
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each ``lang`` in ``docs``, each in its own task.

    Up to ``sample_docs`` documents per language are sampled by hash. Their distinct lines are
    concatenated in hash order and truncated to ``sample_bytes``. Rows with a null language or no
    letters contribute no training text.
    """

    def build_automaton(group: pa.Table) -> pa.Table:
        lines = {
            line for text in group["text"].to_pylist() for line in text.split("\n")
        }
        lines = sorted(lines, key=lambda line: (crc32(line.encode()), line))
        automaton = SuffixAutomaton.of(
            _extract_word_bytes(pa.array(lines))[0][:sample_bytes].tobytes()
        )
        edges = {name: pa.array([getattr(automaton, name)]) for name in _EDGE_COLUMNS}
        size = pa.array([automaton.sample_bytes], pa.int32())
        return pa.table({"lang": group["lang"][:1], "size": size, **edges})

    labelled = docs.filter(F.col("lang").isNotNull())
    lang_counts = broadcast_if_small(
        labelled.groupBy("lang").agg(F.count("*").alias("n"))
    )
    uniform_hash = F.shiftrightunsigned(row_key(), 11) / 2**53
    sampled = (
        labelled.select("lang", "text", uniform_hash.alias("draw"))
        .join(lang_counts, "lang")
        .filter(F.col("text").isNotNull() & (F.col("draw") * F.col("n") < sample_docs))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_docs)
    )
    automata = (
        sampled.groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .filter("size > 0")
        .toArrow()
    )
    return {
        automata["lang"][i].as_py(): SuffixAutomaton(
            automata["size"][i].as_py(),
            *(automata[name][i].values.to_numpy() for name in _EDGE_COLUMNS),
        )
        for i in range(len(automata))
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, the language with the shortest encoding, and a ``score`` from 0 to 1.

    The score is the predicted language's weight, 2 ** -bits, normalised over all languages. The
    full text is the only input and is parsed in 512-byte blocks. Ties are broken by language name
    in code point order. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if ``automata`` is empty.
    """
    sorted_automata = dict(sorted(automata.items()))

    @F.arrow_udf("struct<lang_pred:string, score:double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in arrays.iter_slices(texts, 1 << 24):
                yield _predict_language(texts[chunk], sorted_automata)

    return with_struct_fields(docs, predict_batches(F.col("text")))


def _predict_language(
    texts: pa.Array, automata: Mapping[str, SuffixAutomaton]
) -> pa.StructArray:
    labels = pa.array([*automata, UNDETERMINED])
    best_idx = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    if automata:
        blocks = Blocks.of(*_extract_word_bytes(texts))
        bits = [
            model.count_phrases(blocks) * np.log2(model.sample_bytes)
            for model in automata.values()
        ]
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        bits = np.stack(bits)[:, has_letters]
        best_idx[has_letters] = bits.argmin(axis=0)
        scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    return pa.StructArray.from_arrays(
        [labels.take(best_idx), scores], ["lang_pred", "score"]
    )


def _extract_word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words as lowercase, space-terminated UTF-8 bytes, and the byte count per text."""
    word_bytes, byte_counts = [], []
    for chunk in arrays.iter_slices(texts):
        data, offsets = arrays.concat_utf8(
            arrays.blank_non_ascii_non_letters(pc.utf8_lower(texts[chunk]))
        )
        is_letter = _IS_LETTER.take(data)
        keep_mask = is_letter | np.roll(is_letter, 1)
        word_bytes.append(np.maximum(data * is_letter, 0x20)[keep_mask])
        byte_counts.append(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    return np.concatenate(word_bytes), np.concatenate(byte_counts)
