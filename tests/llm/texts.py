"""Synthetic text generators and shared helpers for the corpus tests."""

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def make_text(seed: int, n_words: int) -> str:
    """Generate a line of synthetic words, with a period after every tenth word and at the end."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return ". ".join(" ".join(words[i : i + 10]) for i in range(0, n_words, 10)) + "."


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new tokens."""
    words, rng = text.split(" "), Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def brute_force_components(
    items: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for left, right in combinations(components, 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "word"),
    (5, make_text(5, 40)),
    (5, make_text(5, 40)),
    (5, make_text(6, 40)),
    (None, make_text(7, 40)),
    (None, None),
    (-8, make_text(8, 12_000)),
    (9, "ÄÖ İstanbul 😀 漢字。\u00a0x\x0by\x1fz\ufeff\0"),
    (10, "a" * 30_000),
    (11, "la " * 3000),
    (2**62, make_text(7, 40)),
]
