"""Text normalization for case- and accent-insensitive comparisons."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    upper,
)

# Upper bound on the code points of precomposed characters that contain combining marks.
_LAST_COMPOSED_CODE_POINT = 0x1FFFF


def normalized(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces. Accents are preserved."""
    return lower(trim(text))


def parse_list_items(text: Column | str) -> Column:
    """Split comma-separated text into a sorted array of distinct, normalized, non-empty items."""
    items = transform(split(text, ","), normalized)
    return sort_array(array_distinct(array_remove(items, "")))


def folded(text: Column | str) -> Column:
    """Case-fold the text and strip accents and other combining marks, composed or decomposed."""
    accented_chars, base_chars = _build_unaccent_mapping()
    return translate(
        regexp_replace(lower(upper(text)), r"\p{M}", ""), accented_chars, base_chars
    )


@cache
def _build_unaccent_mapping() -> tuple[str, str]:
    """Return aligned strings of precomposed characters and their bases for ``F.translate``."""
    base_by_char = {"ς": "σ"}  # Final sigma and sigma share one uppercase form.
    for character in map(chr, range(_LAST_COMPOSED_CODE_POINT)):
        if not unicodedata.is_normalized("NFD", character):
            base, *marks = unicodedata.normalize("NFD", character)
            if marks and all(
                unicodedata.category(mark).startswith("M") for mark in marks
            ):
                base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())
