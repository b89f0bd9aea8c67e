"""Normalization and comparison of manually entered names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column

# Word delimiters in addition to the plain space. Staging views use other whitespace and ASCII
# punctuation, except the apostrophe, the backtick and the equals sign.
STAGING_BREAKS = r"[\p{IsWhite_Space}\p{Punct}&&[^ '`=]]"
# History and town reports use any whitespace or punctuation except apostrophes.
DISPLAY_BREAKS = r"[\p{IsWhite_Space}\p{Punct}\p{P}&&[^ '’]]"

# The Unicode blocks that contain Latin letters with diacritics.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))

_BASE_LETTERS = {
    letter: decomposed[0]
    for block in _ACCENTED_BLOCKS
    for letter in map(chr, block)
    if (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """True if all of ``text``, including any trailing newline, matches the Java regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def title_case(text: ColumnOrName, breaks: str = STAGING_BREAKS) -> Column:
    """Capitalise each word, where punctuation starts a word too: ``Sierra-Lumbre``, ``P.C.D.O.``.

    ``initcap`` starts words at spaces only, so a space is slipped in after every other break and
    taken out again. Names of letters and spaces, which are most, skip that detour.
    """
    spaced = F.regexp_replace(text, f"({breaks})", "$1 ")
    capitalized = F.regexp_replace(F.initcap(spaced), f"({breaks}) ", "$1")
    return F.when(matches(text, "[A-Za-z ]*+"), F.initcap(text)).otherwise(capitalized)


def fold_name(text: ColumnOrName) -> Column:
    """Normalize a name for comparison: uppercase it, strip accents and collapse whitespace.

    Most names are already normalized and take a fast path.
    """
    unaccented = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    without_marks = F.regexp_replace(unaccented, r"\p{M}+", "")
    folded = F.upper(
        F.trim(F.regexp_replace(without_marks, r"\p{IsWhite_Space}+", " "))
    )
    return F.when(
        matches(text, "[A-Z.,'-]++(?: [A-Z.,'-]++)*+"), as_column(text)
    ).otherwise(folded)


def letters_and_digits(text: ColumnOrName) -> Column:
    """Normalize a name and remove punctuation and spaces, so that ``S.R.L.`` equals ``SRL``."""
    return F.regexp_replace(fold_name(text), r"[^\p{L}\p{N}]+", "")
