"""Text normalization helpers that preserve non-ASCII characters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, to_column

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(ascii_lower(text), " {2,}", " "))


def plain_payee(note: ColumnOrName) -> Column:
    """Normalize a payee name and strip a trailing store number such as ' #26'."""
    return F.regexp_replace(normalize_text(note), r" #[0-9]+\z", "")


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(character), F.lit(""))
    )


def remove_char_at(text: ColumnOrName, position: Column) -> Column:
    """Remove the code point at the 1-based `position`. Position 0 removes nothing."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters."""
    escaped = to_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
