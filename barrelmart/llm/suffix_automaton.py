"""Suffix automata for vectorised greedy parsing of texts into substrings of a sample."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barrelmart.llm import arrays

BLOCK_BYTES = 512


@dataclass(frozen=True)
class SuffixAutomaton:
    """Transitions of the minimal automaton that accepts every substring of a sample."""

    sample_bytes: int
    source: np.ndarray
    symbol: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton online in linear time (Blumer et al., 1985). The start state is 0."""
        transitions = [{}]
        suffix_link = [-1]
        max_len = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_len.append(max_len[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = transitions[state][byte]
            if max_len[next_state] == max_len[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_len.append(max_len[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
        return cls(
            len(sample),
            arrays.group_ids(np.array([len(edges) for edges in transitions])).astype(
                np.int32
            ),
            np.array([byte for edges in transitions for byte in edges], np.int32),
            np.array(
                [state for edges in transitions for state in edges.values()], np.int32
            ),
        )

    def count_phrases(self, blocks: "Blocks") -> np.ndarray:
        """Count the greedy longest matches per text. Each unknown byte counts as one phrase."""
        table, byte_to_column = self._table()
        states = np.zeros(len(blocks.text), np.int32)
        phrase_counts = np.zeros(len(blocks.text), np.int32)
        for symbols in blocks.steps:
            entries = table.take(states[: len(symbols)] + byte_to_column.take(symbols))
            phrase_counts[: len(symbols)] += entries & 1
            states = entries >> 1
        return np.bincount(blocks.text, phrase_counts, blocks.n_texts)

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the dense transition table and its byte-to-column mapping.

        Each entry is the next row's offset shifted left by one, with the low bit set if a new
        phrase begins. Row 0 is the state between phrases. Bytes not in the sample map to column 0.
        """
        in_sample = np.bincount(self.symbol, minlength=256) > 0
        byte_to_column = (np.cumsum(in_sample) * in_sample).astype(np.int32)
        width = int(in_sample.sum()) + 1
        from_start = self.source == 0
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[self.symbol[from_start]]] += (
            2 * width * self.target[from_start]
        )
        table = np.tile(restart_row, self.target.max(initial=0) + 1)
        table[self.source * width + byte_to_column[self.symbol]] = (
            2 * width * self.target + from_start
        )
        return table, byte_to_column


@dataclass(frozen=True)
class Blocks:
    """Text blocks sorted longest first. ``steps[i]`` holds byte i of every block longer than i."""

    n_texts: int
    text: np.ndarray
    steps: Sequence[np.ndarray]

    @classmethod
    def of(cls, data: np.ndarray, sizes: np.ndarray) -> "Blocks":
        """Split concatenated texts of the given sizes into blocks that are parsed in parallel."""
        n_blocks = -(-sizes // BLOCK_BYTES)
        offsets = arrays.group_offsets(sizes)
        text_ids = arrays.group_ids(n_blocks)
        starts = offsets[text_ids] + BLOCK_BYTES * arrays.positions_in_group(n_blocks)
        lengths = np.minimum(offsets[text_ids + 1] - starts, BLOCK_BYTES)
        order = np.argsort(-lengths, kind="stable")
        starts, n_active = starts[order], np.searchsorted(
            -lengths[order], -np.arange(BLOCK_BYTES)
        )
        steps = [data[i:].take(starts[:n]) for i, n in enumerate(n_active) if n]
        return cls(len(sizes), text_ids[order], steps)
