"""Column expressions for text. *Words* are delimited by ASCII whitespace."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")
