"""Normalisation of labels and column headers."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lower-case Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x1F00))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii() and plain.islower()
}


def normalise_name(name: Column | str) -> Column:
    """Trim and upper-case a place name for matching, preserving accents."""
    return F.upper(F.trim(name))


def abbreviate(label: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(text, replacement)`` rules in order, as case-sensitive substring replacements."""
    for text, replacement in rules:
        label = F.replace(label, F.lit(text), F.lit(replacement))
    return label


def snake_case(header: Column) -> Column:
    """Convert a header to a snake_case identifier: ``Date & Time`` becomes ``date_time``.

    Accents and apostrophes are removed. A result that is empty or starts with a digit is prefixed
    with ``x``.
    """
    lower = F.lower(F.coalesce(header, F.lit("")))
    unaccented = F.translate(
        lower, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"[\p{Mn}'’]", ""), "[^a-z0-9]+", "_"
    )
    return F.regexp_replace(F.btrim(words, F.lit("_")), "^(?![a-z])", "x")
