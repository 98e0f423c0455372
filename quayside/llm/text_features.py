"""Statistics of whole texts as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a maximal run of characters other than the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def words_of(text: str | Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def occurrences(text: str | Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.length(text) - F.length(F.translate(text, characters, ""))
