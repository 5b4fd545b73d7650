"""Place name normalization, so that 'St. Louis' and ' st louis' share the same partition and grouping key."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

PlaceKey = Callable[[Column], Column]

# Each run of separator characters is replaced with a single underscore.
ASCII_SEPARATORS = "[^a-z0-9]+"
ANY_SCRIPT_SEPARATORS = r"[^\p{L}\p{M}\p{Nd}]+"

# Key for names that have no letters or digits left after normalization.
UNREADABLE_KEY = "_"

_LATIN_LETTERS = [chr(code) for code in range(0x00C0, 0x0250)]
ACCENTED_LETTERS = "".join(
    c for c in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", c)
)
BASE_LETTERS = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED_LETTERS)
COMBINING_MARKS = "".join(chr(code) for code in range(0x0300, 0x0370))


def trim_and_lower(text: Column) -> Column:
    """Trim spaces and lowercase using locale-independent Unicode rules.

    Plain ``lower`` uses the JVM locale, so an executor with a Turkish locale would turn 'I' into 'ı'.
    """
    return lower(collate(trim(text), "UNICODE")).cast("string")


def is_missing(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def is_unreadable(name: Column) -> Column:
    """Return true if the name normalizes to ``UNREADABLE_KEY``.

    This is cheaper than computing the key, because the regex stops at the first letter or digit.
    """
    return ~is_missing(name) & ~trim_and_lower(name).rlike("[a-z0-9]")


def normalize_text(text: Column, separators: str = ASCII_SEPARATORS) -> Column:
    """Trim, lowercase and replace each run of ``separators`` with '_'. Blank text yields an empty string."""
    return regexp_replace(trim_and_lower(text), separators, "_")


def fold_accents(text: Column) -> Column:
    """Strip precomposed and combining accents from Latin letters. Letters such as 'ß' and 'ø' are unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(
        translate(text, ACCENTED_LETTERS + COMBINING_MARKS, BASE_LETTERS)
    )


def place_key(name: Column) -> Column:
    """Normalize a place name. Blank names become null, because partition directories cannot distinguish the two."""
    return when(~is_missing(name), normalize_text(name))


def folded_place_key(name: Column) -> Column:
    """Like :func:`place_key`, but with accent folding: 'Köln' becomes 'koln' instead of 'k_ln'."""
    return place_key(fold_accents(name))


def any_script_place_key(name: Column) -> Column:
    """Like :func:`place_key`, but letters of every script are kept, so '東京' does not become '_'."""
    return when(~is_missing(name), normalize_text(name, ANY_SCRIPT_SEPARATORS))


def folded_any_script_place_key(name: Column) -> Column:
    """Fold accents and keep letters of every script: 'Köln' becomes 'koln', and '東京' is unchanged."""
    return any_script_place_key(fold_accents(name))


PLACE_KEYS: dict[str, PlaceKey] = {
    "ascii": place_key,
    "folded": folded_place_key,
    "any-script": any_script_place_key,
    "folded-any-script": folded_any_script_place_key,
}
