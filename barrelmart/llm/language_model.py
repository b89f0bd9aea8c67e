"""Fit a corpus-wide trigram model, stored as sharded Elias-Fano tries, and score texts with it.

The model grows with the corpus, so it is never loaded on a single node. Trigrams are shuffled in
compressed payloads (parcels) to the shard of their middle word, both for counting and for lookup.
Frequent words are salted across shards, so their word pairs are aggregated and looked up in a
separate stage.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.llm import arrays, parcels
from barrelmart.llm.frames import row_key
from barrelmart.llm.ngram_trie import (
    STEPS_PER_DECADE,
    Counts,
    PairTable,
    Trie,
    build_pair_table,
    build_trie,
    pair_costs,
    quantise,
    lookup_rare_counts,
    rare_word_cost_reduction,
    write_sections,
)
from barrelmart.llm.scratch import qualify_uri, scratch_files, scratch_tables
from barrelmart.llm.vocabulary import TOKEN_HASH_RANGE, Vocabulary, hash_tokens
from barrelmart.workspace import scratch_folder

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 1 << 22
_LOOKUP_ROWS = 1 << 18
_MERGE_ROWS = 1 << 21
_MANIFEST_SHARD = -1
_MANY_BLOCKS = -1
_MESSAGE_SCHEMA = "block long, shard long, parcel binary, doc_ids array<long>"
# Unresolved pairs are addressed to their shard, and completed sums to ~block (bitwise complement).
_ROUTED_MESSAGE_SCHEMA = f"{_MESSAGE_SCHEMA}, address long"
_FIT_MESSAGE_SCHEMA = "shard long, kind string, parcel binary"
_NO_WORDS = np.zeros((2, 0), np.int64)
_SUMS_SCHEMA = "block long, text long, doc_id long, n_tokens long, n_known long, log_counts double, cost long"


@dataclass(frozen=True)
class Routing:
    """Maps each trigram to a lane (a partition key based on its middle word) and a shard.

    To avoid skew, a word with more than ``lane_tokens`` occurrences is split into several lanes,
    salted by the preceding word. All of its lanes back off to the same successor counts.
    """

    vocabulary: Vocabulary
    lane_tokens: int
    n_shards: int

    def trigrams(self, codes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Return each trigram's lane, first word and last word, left-padding with end tokens."""
        previous = np.roll(codes, 1)
        first_words = np.roll(codes, 2)
        first_words[arrays.group_offsets(sizes)[:-1]] = codes[-1]
        return [self._lanes(previous, first_words), first_words, codes]

    def shards(self, lanes: np.ndarray) -> np.ndarray:
        """Return the shard of each lane."""
        return _hash_codes(lanes) % self.n_shards

    def pair_shards(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard that holds the global count of each pair."""
        return self.shards(self._lanes(previous, words))

    def split_words(self, lanes: np.ndarray) -> np.ndarray:
        """Return each lane's word if that word is split across several lanes, otherwise -1."""
        words = np.where(
            lanes < TOKEN_HASH_RANGE, lanes % max(self.vocabulary.n_common, 1), lanes
        )
        return np.where(
            self.vocabulary.common_counts(words) > self.lane_tokens, words, -1
        )

    def _lanes(self, previous: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        lanes = previous.copy()
        counts = self.vocabulary.common_counts(previous)
        hot_idx = np.flatnonzero(counts > self.lane_tokens)
        salt = _hash_codes(neighbours[hot_idx]) % (
            counts[hot_idx] // self.lane_tokens + 1
        )
        lanes[hot_idx] += salt * self.vocabulary.n_common
        return lanes


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model: its routing and the folder of per-shard tries and pair tables, where needed.

    ``split_totals`` holds each split word's successor count and total continuation count.
    """

    routing: Routing
    folder: str
    shard_bytes: np.ndarray
    has_pairs: np.ndarray
    split_totals: np.ndarray


def fit_trigrams(
    docs: DataFrame,
    folder: str | None = None,
    shard_tokens: int = 1_000_000,
    lane_tokens: int = 100_000,
    common_words: int = 1 << 18,
) -> TrigramModel:
    """Count all trigrams in the corpus and write the tries to a folder shared by the executors.

    Nothing is sampled or pruned. ``shard_tokens`` and ``lane_tokens`` set the shard and lane sizes,
    and ``common_words`` sets the size of the only table replicated to every task; see
    :class:`Vocabulary`. None of them affects the scores.
    Null texts are treated as empty, and duplicate rows are counted once per occurrence.
    """
    spark = docs.sparkSession
    folder = qualify_uri(spark, folder or scratch_folder(spark, "trigrams"))
    with scratch_tables(spark, "trigram-counts") as store, scratch_files(
        spark, "drafts"
    ) as drafts:
        vocabulary = Vocabulary.count(docs, common_words, store)
        routing = Routing(
            vocabulary, lane_tokens, vocabulary.n_tokens // shard_tokens + 1
        )
        messages = store(
            docs.select("text")
            .mapInArrow(partial(_count_trigrams, routing), "shard long, parcel binary")
            .groupBy("shard")
            .applyInArrow(
                _make_group_handler(_stage_shard, routing, drafts), _FIT_MESSAGE_SCHEMA
            )
        )
        is_pair = F.col("kind").startswith("pair")
        is_total = F.col("kind") == "totals"
        pair_results = store(
            messages.filter(is_pair)
            .groupBy("shard")
            .applyInArrow(
                _make_group_handler(_aggregate_pairs, routing, folder),
                _FIT_MESSAGE_SCHEMA,
            )
        )
        has_pairs, totals = _collect_split_totals(
            routing, pair_results.filter(is_total).toArrow()
        )
        finalise = _make_group_handler(_finalise_shard, routing, totals, drafts, folder)
        shard_stats = store(
            messages.filter(~is_pair)
            .union(pair_results.filter(~is_total))
            .groupBy("shard")
            .applyInArrow(finalise, "shard long, size long")
        ).toArrow()
    shard_bytes = np.zeros(routing.n_shards, np.int64)
    shard_bytes[shard_stats["shard"].to_numpy()] = shard_stats["size"].to_numpy()
    return TrigramModel(routing, folder, shard_bytes, has_pairs, totals)


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its words and end token.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, a unigram baseline with add-one smoothing. Other columns are dropped. A null or
    empty text is scored as the end token alone. Rows are scored independently, regardless of their
    ids. A model fitted on an empty corpus scores every text as 0.
    """
    # Sort so that the blocks stay deterministic if a task is retried on reordered input.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions(row_key())
    sums = (
        sorted_docs.mapInArrow(
            partial(_build_lookup_requests, model.routing), _MESSAGE_SCHEMA
        )
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_process_lookup_requests, model), _ROUTED_MESSAGE_SCHEMA)
        .groupBy("address")
        .applyInArrow(_make_group_handler(_compute_partial_sums, model), _SUMS_SCHEMA)
        .groupBy("block", "text")
        .agg(
            F.max("doc_id").alias("doc_id"),
            *(
                F.sum(name).alias(name)
                for name in ("n_tokens", "n_known", "log_counts", "cost")
            ),
        )
    )
    vocabulary = model.routing.vocabulary
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(vocabulary.add_one_total)
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-F.col("cost") / STEPS_PER_DECADE).alias("score"),
    )


def _shard_uri(folder: str, shard: int, kind: str = "trie") -> str:
    return f"{folder}/shard-{shard}.{kind}"


def _make_group_handler(func: Callable[..., Batches], *args) -> Callable:
    """Wrap ``func(*args, key, rows)`` in the iterator signature expected by ``applyInArrow``."""

    def handle_group(key: tuple[pa.Scalar, ...], rows: Batches) -> Batches:
        yield from func(*args, key[0].as_py(), rows)

    return handle_group


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return (arrays.mix64(codes.view(np.uint64)) >> np.uint64(1)).view(np.int64)


def _count_trigrams(routing: Routing, rows: Batches) -> Batches:
    for batch in rows:
        for block_slice in arrays.iter_slices(batch["text"], _BLOCK_BYTES):
            tokens, sizes = hash_tokens(batch["text"][block_slice])
            trigrams = routing.trigrams(routing.vocabulary.codes(tokens), sizes)
            counted = _merge_trigram_counts([*trigrams, np.ones_like(tokens)])
            shards, payloads = parcels.pack_by_address(
                routing.shards(counted[0]), counted
            )
            yield pa.record_batch({"shard": shards, "parcel": payloads})


def _merge_trigram_counts(counted: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the counts of identical trigrams, sorting by hash to make them adjacent."""
    lanes, first_words, words, counts = counted
    hashes = _hash_codes(_hash_codes(_hash_codes(lanes + 1) ^ first_words) ^ words)
    hashes, order = arrays.sort_with_indices(hashes >> len(hashes).bit_length())
    is_first = np.diff(hashes, prepend=-1) != 0
    tie_idx = np.flatnonzero(~is_first)
    row_idx = order[tie_idx]
    prev_idx = order[tie_idx - 1]
    is_first[tie_idx] = np.logical_or.reduce(
        [key[row_idx] != key[prev_idx] for key in counted[:3]]
    )
    group_starts = np.flatnonzero(is_first)
    totals = np.zeros_like(counts)
    totals[order[group_starts]] = np.add.reduceat(counts[order], group_starts)
    nonzero_idx = np.flatnonzero(totals > 0)
    return [column[nonzero_idx] for column in (lanes, first_words, words, totals)]


def _emit_fit_messages(
    kind: str, shards: np.ndarray, columns: Sequence[np.ndarray]
) -> Batches:
    if len(shards):
        shards, payloads = parcels.pack_by_address(shards, columns)
        yield pa.record_batch(
            {"shard": shards, "kind": [kind] * len(payloads), "parcel": payloads}
        )


def _group_by_kind(notes: Batches) -> dict[str, np.ndarray]:
    chunks_by_kind = defaultdict(list)
    for batch in notes:
        for kind, payload in zip(
            batch["kind"].to_pylist(), batch["parcel"].to_pylist()
        ):
            chunks_by_kind[kind].append(parcels.unpack(payload))
    return {kind: np.hstack(chunks) for kind, chunks in chunks_by_kind.items()}


def _stage_shard(routing: Routing, drafts: str, shard: int, rows: Batches) -> Batches:
    """Write a shard's counts to staging and emit its split-word pairs for aggregation."""
    counts = Counts.of(*_accumulate_shard_counts(rows))
    counts.write(_shard_uri(drafts, shard, "counts"))
    # Emit a marker so that the shard is finalised even if it receives no other message.
    yield from _emit_fit_messages("drafted", np.array([shard]), [np.array([shard])])

    previous = routing.split_words(counts.lane_keys)[counts.successor_lane]
    nodes = np.flatnonzero(previous >= 0)
    pairs = previous[nodes], counts.vocabulary[counts.successor_word[nodes]]
    columns = [*pairs, counts.continuations()[nodes], np.full_like(nodes, shard), nodes]
    yield from _emit_fit_messages("pairs", routing.pair_shards(*pairs), columns)

    # A rare word's contexts are the words that precede it, and their shards need its count.
    words = counts.lane_keys[counts.context_lane]
    n = counts.lane_counts()[counts.context_lane]
    contexts = counts.vocabulary[counts.context_word]
    is_repeated = (words >= TOKEN_HASH_RANGE) & (n > 1)
    is_split = routing.split_words(contexts) >= 0
    for kind, mask in (
        ("pair words", is_repeated & is_split),
        ("words", is_repeated & ~is_split),
    ):
        yield from _emit_fit_messages(
            kind,
            routing.pair_shards(contexts[mask], words[mask]),
            [words[mask], n[mask]],
        )


def _aggregate_pairs(
    routing: Routing, folder: str, shard: int, rows: Batches
) -> Batches:
    """Write a shard's pair table and send the global successor counts back to each lane."""
    messages = _group_by_kind(rows)
    previous, words, continuations, source_shards, nodes = messages["pairs"]
    repeated_words = messages.get("pair words", _NO_WORDS)
    sections, sums, totals = build_pair_table(
        previous, words, continuations, repeated_words
    )
    write_sections(sections, _shard_uri(folder, shard, "pairs"))
    yield from _emit_fit_messages("totals", np.full_like(totals[0], shard), totals)
    rare_counts = lookup_rare_counts(words, repeated_words)
    changed = (sums > continuations) | (rare_counts > 1)
    yield from _emit_fit_messages(
        "sums",
        source_shards[changed],
        [nodes[changed], sums[changed], rare_counts[changed]],
    )


def _collect_split_totals(
    routing: Routing, notes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the shards with a pair table, and each split word's global totals."""
    words, *subtotals = _group_by_kind(notes.to_batches()).get(
        "totals", np.zeros((3, 0), np.int64)
    )
    totals = np.stack([np.bincount(words, subtotal) for subtotal in subtotals]).astype(
        np.int64
    )
    return np.isin(np.arange(routing.n_shards), notes["shard"].to_numpy()), totals


def _finalise_shard(
    routing: Routing,
    totals: np.ndarray,
    drafts: str,
    folder: str,
    shard: int,
    rows: Batches,
) -> Batches:
    counts = Counts.read(_shard_uri(drafts, shard, "counts"))
    messages = _group_by_kind(rows)
    continuations = counts.continuations()
    split_words = routing.split_words(counts.lane_keys)
    rare_counts = lookup_rare_counts(
        counts.vocabulary, messages.get("words", _NO_WORDS)
    )
    if "sums" in messages:
        nodes, sums, word_counts = messages["sums"]
        continuations[nodes], rare_counts[counts.successor_word[nodes]] = (
            sums,
            word_counts,
        )
    unigrams = routing.vocabulary.unigrams
    sections = build_trie(
        counts, continuations, rare_counts, split_words, totals, unigrams
    )
    write_sections(sections, _shard_uri(folder, shard))
    yield pa.record_batch({"shard": [shard], "size": [sum(map(len, sections))]})


def _accumulate_shard_counts(rows: Batches) -> np.ndarray:
    """Return a shard's trigram counts, merging incrementally in case one context is skewed."""
    payloads = (payload.as_py() for batch in rows for payload in batch["parcel"])
    acc = []
    for chunks in parcels.unpack_in_batches(payloads, _MERGE_ROWS):
        acc = [np.hstack([*map(_merge_trigram_counts, acc), *chunks])]
    return acc[0]


def _build_lookup_requests(routing: Routing, rows: Batches) -> Batches:
    """For each block of texts, emit per-shard requests and a manifest of ids and local sums."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in rows:
        for block_slice in arrays.iter_slices(batch["text"], _BLOCK_BYTES):
            tokens, sizes = hash_tokens(batch["text"][block_slice])
            codes = routing.vocabulary.codes(tokens)
            text_ids = arrays.group_ids(sizes)
            trigrams = routing.trigrams(codes, sizes)
            shards, payloads = parcels.pack_by_address(
                routing.shards(trigrams[0]), [*trigrams, text_ids]
            )
            counts = routing.vocabulary.common_counts(codes)
            manifest = _aggregate_by_text(
                text_ids, np.ones_like(text_ids), counts, np.zeros_like(text_ids)
            )
            doc_ids = [
                batch["doc_id"][block_slice].to_pylist(),
                *[None] * len(payloads),
            ]
            yield pa.record_batch(
                {
                    "block": np.full(len(doc_ids), next(block_ids)),
                    "shard": np.append(_MANIFEST_SHARD, shards),
                    "parcel": [manifest, *payloads],
                    "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                }
            )


def _build_routed_batch(
    block_ids: np.ndarray, shard: int, payloads: Sequence[bytes], addresses: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": block_ids,
            "shard": np.full(len(block_ids), shard),
            "parcel": pa.array(payloads, pa.binary()),
            "doc_ids": pa.nulls(len(block_ids), pa.list_(pa.int64())),
            "address": addresses,
        }
    )


def _split_batches_by_shard(rows: Batches) -> Batches:
    """Split the record batches at shard boundaries."""
    for batch in rows:
        start = 0
        for _, group in groupby(batch["shard"].to_pylist()):
            shard_batch = batch.slice(start, len(list(group)))
            start += len(shard_batch)
            yield shard_batch


def _process_lookup_requests(model: TrigramModel, rows: Batches) -> Batches:
    """Resolve each trigram request to per-text sums and forward any unresolved pairs."""
    for shard, messages in groupby(
        _split_batches_by_shard(rows), lambda batch: batch["shard"][0].as_py()
    ):
        if shard != _MANIFEST_SHARD:
            yield from _query_shard(model, shard, messages)
            continue
        for batch in messages:
            block_ids = batch["block"].to_numpy()
            doc_ids = batch["doc_ids"].cast(pa.list_(pa.int64()))
            manifests = _build_routed_batch(
                block_ids, shard, batch["parcel"].to_pylist(), ~block_ids
            )
            yield manifests.set_column(3, "doc_ids", doc_ids)


def _query_shard(model: TrigramModel, shard: int, messages: Batches) -> Batches:
    """Yield a shard's responses. Blocks have few unresolved pairs each, so they share payloads."""
    routing = model.routing
    unigrams = model.routing.vocabulary.unigrams
    trie = Trie(_shard_uri(model.folder, shard)) if model.shard_bytes[shard] else None
    pending_blocks = []

    def iter_payloads() -> Iterator[bytes]:
        for batch in messages:
            pending_blocks.extend(batch["block"].to_pylist())
            yield from (payload.as_py() for payload in batch["parcel"])

    for requests in parcels.unpack_in_batches(iter_payloads(), _LOOKUP_ROWS):
        block_ids, sizes = np.array(pending_blocks[: len(requests)]), [
            request.shape[1] for request in requests
        ]
        del pending_blocks[: len(requests)]
        lanes, first_words, words, text_ids = np.hstack(requests)
        zeros = np.zeros_like(text_ids)
        if trie:
            costs, counts, pair_found = trie.look_up(
                lanes, first_words, words, unigrams
            )
        else:
            costs, counts, pair_found = (
                quantise(unigrams(words)),
                zeros,
                zeros.astype(bool),
            )
        # Every token is the middle word of one trigram. The manifest already counts common words.
        counts = counts * (lanes >= TOKEN_HASH_RANGE)
        rare_idx = np.flatnonzero(counts > 0)
        costs[rare_idx] -= rare_word_cost_reduction(
            lanes[rare_idx], counts[rare_idx], unigrams
        )
        block_columns = (
            np.split(column, np.cumsum(sizes)[:-1])
            for column in (text_ids, zeros, counts, costs)
        )
        yield _build_routed_batch(
            block_ids, shard, list(map(_aggregate_by_text, *block_columns)), ~block_ids
        )

        unresolved_idx = np.flatnonzero(~pair_found)
        unresolved_idx = unresolved_idx[routing.split_words(lanes[unresolved_idx]) >= 0]
        if len(unresolved_idx):
            pairs = routing.split_words(lanes[unresolved_idx]), words[unresolved_idx]
            columns = [
                *pairs,
                np.repeat(block_ids, sizes)[unresolved_idx],
                text_ids[unresolved_idx],
            ]
            addresses, payloads = parcels.pack_by_address(
                routing.pair_shards(*pairs), columns
            )
            yield _build_routed_batch(
                np.full_like(addresses, _MANY_BLOCKS), shard, payloads, addresses
            )


def _compute_partial_sums(model: TrigramModel, address: int, rows: Batches) -> Batches:
    """Yield partial sums per text, from either a block's responses or a shard's pair costs."""
    if address < 0:
        yield _sum_block_replies(~address, pa.Table.from_batches(rows))
        return
    unigrams = model.routing.vocabulary.unigrams
    uri = _shard_uri(model.folder, address, "pairs")
    pair_table = PairTable(uri) if model.has_pairs[address] else None
    payloads = (payload.as_py() for batch in rows for payload in batch["parcel"])
    for requests in parcels.unpack_in_batches(payloads, _LOOKUP_ROWS):
        previous, words, block_ids, text_ids = np.hstack(requests)
        yield pa.record_batch(
            {
                "block": block_ids,
                "text": text_ids,
                "doc_id": pa.nulls(len(text_ids), pa.int64()),
                "n_tokens": np.zeros_like(text_ids),
                "n_known": np.zeros_like(text_ids),
                "log_counts": np.zeros(len(text_ids)),
                "cost": pair_costs(
                    pair_table, previous, words, model.split_totals, unigrams
                ),
            }
        )


def _aggregate_by_text(
    text: np.ndarray, tokens: np.ndarray, counts: np.ndarray, costs: np.ndarray
) -> bytes:
    """Pack each text's token count, known-token count, cost and sum of log10(count + 1)."""
    group_starts = np.flatnonzero(np.diff(text, prepend=-1))
    sums = (
        np.add.reduceat(values, group_starts)
        for values in (tokens, np.sign(counts), costs)
    )
    log_counts = np.add.reduceat(np.log10(counts + 1), group_starts)
    return _pack_sums(text[group_starts], *sums, log_counts)


def _pack_sums(*columns: np.ndarray) -> bytes:
    """Pack the sums, zigzag-encoding the costs because a partial cost may be negative."""
    *counts, costs, log_counts = columns
    return parcels.pack(
        [*counts, (costs << 1) ^ (costs >> 63), log_counts.view(np.int64)]
    )


def _sum_block_replies(block: int, replies: pa.Table) -> pa.RecordBatch:
    replies = replies.sort_by("shard")
    doc_ids = replies["doc_ids"][0].values
    text_ids, n_tokens, n_known, costs, log_counts = np.hstack(
        [parcels.unpack(payload) for payload in replies["parcel"].to_pylist()]
    )
    return pa.record_batch(
        {
            "block": np.full(len(doc_ids), block),
            "text": np.arange(len(doc_ids)),
            "doc_id": doc_ids,
            "n_tokens": np.bincount(text_ids, n_tokens).astype(np.int64),
            "n_known": np.bincount(text_ids, n_known).astype(np.int64),
            "log_counts": np.bincount(text_ids, log_counts.view(np.float64)),
            "cost": np.bincount(text_ids, (costs >> 1) ^ -(costs & 1)).astype(np.int64),
        }
    )
