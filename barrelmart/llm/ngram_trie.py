"""One shard of a trigram model as an Elias-Fano trie, based on Pibiri and Venturini (2017).

The root node of a trigram (older, previous, word) is its *lane*, which identifies the previous
word. All nodes used to predict the word are stored under that root::

    lane ─┬─ successors: word                 P(word | previous)
          └─ contexts:   older ── trigrams    P(word | older, previous)

A trigram is labelled by the word's rank among the lane's successors, which is far smaller than a
word id. Probabilities are interpolated Kneser-Ney, stored in back-off form at one byte each.

A frequent word is *split* across several lanes, which share one P(word | previous). Each lane
stores it for its own successors only; the pair (bigram) tables cover all successors.

A shard only has counts for its own rare words. Returned costs therefore exclude
:func:`rare_word_cost_reduction`, which is subtracted by the shard that owns the word.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from barrelmart.llm import arrays, parcels
from barrelmart.llm.elias_fano import EliasFano, encode

DISCOUNT = 0.75
STEPS_PER_DECADE = 24

Unigrams = Callable[..., np.ndarray]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Convert each probability to a *cost*: its -log10, rounded to whole quantisation steps."""
    return np.rint(-np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


def rare_word_cost_reduction(
    words: np.ndarray, rare_counts: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """Return each rare word's unigram cost reduction versus an unseen word (0 for common words)."""
    return quantise(unigrams(words)) - quantise(unigrams(words, rare_counts))


@dataclass(frozen=True)
class Counts:
    """A shard's nodes in trie order, with the occurrence count of each trigram."""

    vocabulary: np.ndarray
    lane_keys: np.ndarray
    context_lane: np.ndarray
    successor_lane: np.ndarray
    trigram_context: np.ndarray
    context_word: np.ndarray
    successor_word: np.ndarray
    trigram_rank: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(
        cls,
        lanes: np.ndarray,
        context_words: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
    ) -> "Counts":
        """Arrange trigram counts in trie order, summing the counts of duplicate trigrams."""
        lane, lane_keys = pd.factorize(lanes, sort=True)
        local_ids, vocabulary = pd.factorize(
            np.concatenate([context_words, words]), sort=True
        )
        context, context_lane, context_word = _index_child_nodes(
            lane, local_ids[: len(lane)]
        )
        successor, successor_lane, successor_word = _index_child_nodes(
            lane, local_ids[len(lane) :]
        )
        trigram, trigram_context, trigram_successor = _index_child_nodes(
            context, successor
        )
        rank = arrays.positions_in_group(np.bincount(successor_lane))[trigram_successor]
        parents = context_lane, successor_lane, trigram_context
        occurrences = np.bincount(trigram, counts).astype(np.int64)
        return cls(
            vocabulary,
            lane_keys,
            *parents,
            context_word,
            successor_word,
            rank,
            occurrences,
        )

    @classmethod
    def read(cls, uri: str) -> "Counts":
        """Load counts saved by :meth:`write`."""
        sections = list(_read_sections(uri))
        unpacked_fields = (
            parcels.unpack(section.tobytes())[0] for section in sections[5:]
        )
        return cls(*map(_decode_section, sections[:5]), *unpacked_fields)

    def write(self, uri: str) -> None:
        """Write all fields, using Elias-Fano encoding for the first five, which are monotone."""
        fields = list(vars(self).values())
        packed_fields = (parcels.pack([field]) for field in fields[5:])
        write_sections([*map(encode, fields[:5]), *packed_fields], uri)

    def trigram_successor(self) -> np.ndarray:
        """Return the successor node for the last word of each trigram."""
        lane_offsets = arrays.group_offsets(np.bincount(self.successor_lane))
        return lane_offsets[self.context_lane[self.trigram_context]] + self.trigram_rank

    def continuations(self) -> np.ndarray:
        """Return Kneser-Ney continuation counts: the number of distinct contexts per successor."""
        return np.bincount(self.trigram_successor())

    def lane_counts(self) -> np.ndarray:
        """Return the number of tokens in each lane."""
        lanes = self.context_lane[self.trigram_context]
        return np.bincount(lanes, self.occurrences).astype(np.int64)


def build_trie(
    counts: Counts,
    continuations: np.ndarray,
    rare_counts: np.ndarray,
    split_words: np.ndarray,
    split_totals: np.ndarray,
    unigrams: Unigrams,
) -> list[bytes]:
    """Build a shard's file sections, given each successor's continuation count across all lanes.

    ``split_words`` holds each lane's word if it is split, and -1 otherwise. For split words,
    ``split_totals`` holds the number of successors and the sum of their continuation counts.
    ``rare_counts`` is aligned with the shard's vocabulary.
    """
    lane = counts.successor_lane
    context = counts.trigram_context
    is_split = split_words >= 0
    lane_totals = _parent_totals(lane, continuations)
    context_totals = _parent_totals(context, counts.occurrences)
    lane_totals[:, is_split] = split_totals[:, split_words[is_split]]
    unigram_probs = unigrams(counts.vocabulary, rare_counts)[counts.successor_word]
    bigram_probs = _interpolate(continuations, lane_totals[:, lane], unigram_probs)
    trigram_probs = _interpolate(
        counts.occurrences,
        context_totals[:, context],
        bigram_probs[counts.trigram_successor()],
    )
    return [
        encode(counts.vocabulary),
        encode(counts.lane_keys),
        encode(arrays.group_offsets(counts.lane_counts())),
        encode(
            arrays.group_offsets(
                rare_word_cost_reduction(counts.vocabulary, rare_counts, unigrams)
            )
        ),
        # Use weight 1 for split words: only the pair table can determine whether to back off.
        _encode_costs(np.where(is_split, 1, _backoff_weights(lane_totals))),
        *_encode_level(lane, counts.successor_word, bigram_probs),
        *_encode_level(
            counts.context_lane, counts.context_word, _backoff_weights(context_totals)
        ),
        *_encode_level(context, counts.trigram_rank, trigram_probs),
    ]


def build_pair_table(
    previous_words: np.ndarray,
    words: np.ndarray,
    continuations: np.ndarray,
    repeated_counts: np.ndarray,
) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """Aggregate each bigram's continuation counts across lanes.

    Returns the pair table's sections, the bigram total for each input row, and the distinct
    previous words with their successor and continuation counts. For ``repeated_counts``, see
    :func:`lookup_rare_counts`.
    """
    local_ids, vocabulary = pd.factorize(words, sort=True)
    pair_idx, pair_previous, pair_word = _index_child_nodes(previous_words, local_ids)
    sums = np.bincount(pair_idx, continuations).astype(np.int64)
    keys = pair_previous * len(vocabulary) + pair_word
    previous_idx, distinct_previous = pd.factorize(pair_previous)
    sections = [encode(vocabulary), encode(keys), encode(arrays.group_offsets(sums))]
    sections.append(
        encode(arrays.group_offsets(lookup_rare_counts(vocabulary, repeated_counts)))
    )
    return (
        sections,
        sums[pair_idx],
        [distinct_previous, *_parent_totals(previous_idx, sums)],
    )


def lookup_rare_counts(words: np.ndarray, repeated_counts: np.ndarray) -> np.ndarray:
    """Look up the counts of words seen in training, defaulting to 1.

    ``repeated_counts`` has two rows: the ids of repeated words and their counts.
    """
    known_words, first_idx = np.unique(repeated_counts[0], return_index=True)
    return np.append(repeated_counts[1, first_idx], 1)[
        pd.Index(known_words).get_indexer(words)
    ]


def write_sections(sections: list[bytes], uri: str) -> None:
    """Write a shard atomically via a temporary file. Task retries are idempotent."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(np.array([len(sections), *map(len, sections)], "<i8").tobytes())
        stream.writelines(sections)
    filesystem.move(temp_path, path)


class Trie:
    """A trie shard, memory-mapped on a local filesystem and read fully into memory otherwise."""

    def __init__(self, uri: str):
        sections = _read_sections(uri)
        self._vocabulary, self._lanes = (EliasFano(next(sections)) for _ in range(2))
        self._lane_counts, self._rebates = (
            np.diff(_decode_section(next(sections))) for _ in range(2)
        )
        self._lane_backoff = next(sections)
        self._successors, self._contexts, self._trigrams = (
            _TrieLevel(sections) for _ in range(3)
        )

    def look_up(
        self,
        lanes: np.ndarray,
        context_words: np.ndarray,
        words: np.ndarray,
        unigrams: Unigrams,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cost in context, its lane's count, and whether it is a successor there.

        If it is not and the lane belongs to a split word, the caller must add :func:`pair_costs`.
        """
        lane = _find_deduplicated(self._lanes, lanes)
        local_ids = _find_deduplicated(
            self._vocabulary, np.concatenate([context_words, words])
        )
        context, _ = self._contexts.child(lane, local_ids[: len(lane)])
        successor, rank = self._successors.child(lane, local_ids[len(lane) :])
        trigram, _ = self._trigrams.child(context, rank)

        cost = self._trigrams.costs[trigram].astype(np.int64)
        trigram_misses = np.flatnonzero(trigram < 0)
        bigram_misses = np.flatnonzero(successor < 0)
        cost[trigram_misses] = self._successors.costs[successor[trigram_misses]]
        cost += self._rebates[local_ids[len(lane) :]]
        cost[bigram_misses] = quantise(unigrams(words[bigram_misses])) + _take_or_zero(
            self._lane_backoff, lane[bigram_misses]
        )
        cost[trigram_misses] += _take_or_zero(
            self._contexts.costs, context[trigram_misses]
        )
        return cost, _take_or_zero(self._lane_counts, lane), successor >= 0


class PairTable:
    """A shard of the bigrams that start with a split word, aggregated across all its lanes."""

    def __init__(self, uri: str):
        sections = map(EliasFano, _read_sections(uri))
        self._vocabulary, self._keys, self._sums, self._counts = sections

    def look_up(
        self, previous_words: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the input indices, continuation counts and rare-word counts of matched bigrams."""
        local_ids = _find_deduplicated(self._vocabulary, words)
        known_idx = np.flatnonzero(local_ids >= 0)
        pair_idx = self._keys.find(
            previous_words[known_idx] * self._vocabulary.size + local_ids[known_idx]
        )
        matched_idx = known_idx[pair_idx >= 0]
        pair_idx = pair_idx[pair_idx >= 0]
        rare_counts = (
            self._counts[local_ids[matched_idx] + 1]
            - self._counts[local_ids[matched_idx]]
        )
        return matched_idx, self._sums[pair_idx + 1] - self._sums[pair_idx], rare_counts


def pair_costs(
    table: PairTable | None,
    previous_words: np.ndarray,
    words: np.ndarray,
    split_totals: np.ndarray,
    unigrams: Unigrams,
) -> np.ndarray:
    """Return each word's bigram cost after a split word, minus its unigram cost."""
    totals = split_totals[:, previous_words]
    costs = _byte_costs(_backoff_weights(totals))
    if table:
        matched_idx, continuations, rare_counts = table.look_up(previous_words, words)
        unigram_probs = unigrams(words[matched_idx], rare_counts)
        bigram_probs = _interpolate(
            continuations, totals[:, matched_idx], unigram_probs
        )
        costs[matched_idx] = _byte_costs(bigram_probs) - quantise(unigram_probs)
    return costs


class _TrieLevel:
    """The child nodes of the previous trie level, stored as monotone pointers, labels and costs."""

    def __init__(self, sections: Iterator[np.ndarray]):
        self._pointers = EliasFano(next(sections))
        self._labels = EliasFano(next(sections))
        self.costs = next(sections)

    def child(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node and its sibling rank for each (parent, label), or -1 if missing."""
        nodes = np.full(len(parents), -1)
        ranks = np.full(len(parents), -1)
        valid_idx = np.flatnonzero((parents >= 0) & (labels >= 0))
        pair_idx, parents, labels = _index_child_nodes(
            parents[valid_idx], labels[valid_idx]
        )
        parent_idx, parents = _dense_rank_sorted(parents)
        start = self._pointers[parents]
        end = self._pointers[parents + 1]
        node = self._labels.find(self._labels[start][parent_idx] + labels + 1) - 1
        found = (node >= 0) & (node < end[parent_idx])
        nodes[valid_idx] = np.where(found, node, -1)[pair_idx]
        ranks[valid_idx] = np.where(found, node - start[parent_idx], -1)[pair_idx]
        return nodes, ranks


def _encode_level(
    parents: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> list[bytes]:
    """Encode a trie level, offsetting each parent's labels so that the sequence is monotone."""
    pointers = arrays.group_offsets(np.bincount(parents))
    label_offsets = arrays.group_offsets(labels[pointers[1:] - 1] + 1)
    monotone_labels = np.concatenate([[0], label_offsets[parents] + labels + 1])
    return [encode(pointers), encode(monotone_labels), _encode_costs(probabilities)]


def _index_child_nodes(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign node ids to the distinct (parent, label) pairs in sorted order.

    Returns each row's node id, and each node's parent and label.
    """
    label_bits = int(labels.max(initial=0)).bit_length()
    pairs, order = arrays.sort_with_indices(parents << label_bits | labels)
    node_ids = np.empty_like(order)
    node_ids[order], pairs = _dense_rank_sorted(pairs)
    return node_ids, pairs >> label_bits, pairs & ((1 << label_bits) - 1)


def _dense_rank_sorted(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each value, and the distinct values."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)
    return (
        arrays.group_ids(np.diff(run_starts, append=len(sorted_values))),
        sorted_values[run_starts],
    )


def _take_or_zero(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.where(nodes >= 0, values[nodes], 0)


def _parent_totals(parents: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a two-row array of each parent's number of children and the sum of their counts."""
    return np.stack(
        [np.bincount(parents), np.bincount(parents, counts).astype(np.int64)]
    )


def _backoff_weights(totals: np.ndarray) -> np.ndarray:
    """Return the probability mass that each parent reserves for the lower-order model."""
    return DISCOUNT * totals[0] / totals[1]


def _interpolate(
    counts: np.ndarray, totals: np.ndarray, lower_order_probs: np.ndarray
) -> np.ndarray:
    """Return each child's interpolated probability, given its parent's totals."""
    return (counts - DISCOUNT) / totals[1] + _backoff_weights(
        totals
    ) * lower_order_probs


def _byte_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(quantise(probabilities), 255)


def _encode_costs(probabilities: np.ndarray) -> bytes:
    return _byte_costs(probabilities).astype(np.uint8).tobytes()


def _read_sections(uri: str) -> Iterator[np.ndarray]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        data = np.frombuffer(file.read_buffer(), np.uint8)
    header_size = 8 + 8 * int(data[:8].view("<i8")[0])
    return iter(
        np.split(data[header_size:], np.cumsum(data[8:header_size].view("<i8"))[:-1])
    )


def _decode_section(section: np.ndarray) -> np.ndarray:
    sequence = EliasFano(section)
    return sequence[np.arange(sequence.size)]


def _find_deduplicated(sequence: EliasFano, keys: np.ndarray) -> np.ndarray:
    codes, distinct_keys = pd.factorize(keys)
    return sequence.find(distinct_keys)[codes]
