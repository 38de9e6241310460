"""Label normalisation and matching. Null labels never match."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, octet_length

from barograph.functions.columns import ColumnOrName, column

WHITE_SPACE = " \t\r\n"


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` removes only spaces."""
    return btrim(column(text), lit(characters))


def normalize_text(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, then surrounding double quotes, and convert to lowercase."""
    return lower(strip(strip(column(text).cast("string")), '"'))


def matches(text: ColumnOrName, pattern: str, case_sensitive: bool = False) -> Column:
    """Return whether the text contains a regex match. Case-insensitive matching is Unicode-aware."""
    return (
        column(text)
        .cast("string")
        .rlike(pattern if case_sensitive else f"(?iu){pattern}")
    )


def contains_phrase(text: ColumnOrName, phrase: str) -> Column:
    """Return whether the text contains the literal phrase, ignoring case.

    A case-sensitive match is tried first, and the regex is skipped for text shorter than the phrase.
    """
    is_long_enough = octet_length(column(text).cast("string")) >= len(phrase)
    return column(text).contains(phrase) | (
        is_long_enough & matches(text, re.escape(phrase))
    )


def equals_any(text: ColumnOrName, *labels: str) -> Column:
    """Return whether the text equals any of the labels, ignoring case."""
    return matches(text, rf"\A(?:{'|'.join(map(re.escape, labels))})\z")


def contains_any(
    text: ColumnOrName, phrases: Sequence[str], whole_words: Sequence[str] = ()
) -> Column:
    """Return whether the text contains any of ``phrases``, or ``whole_words`` on word boundaries, ignoring case."""
    patterns = [
        *map(re.escape, phrases),
        *(rf"\b{re.escape(words)}\b" for words in whole_words),
    ]
    return matches(text, "(?U)" + "|".join(patterns)) if patterns else lit(False)
