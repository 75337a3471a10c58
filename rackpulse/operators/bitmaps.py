"""Integer sets as 64-bit bitmap words.

Group by :func:`word_start` and aggregate :func:`bit_mask` with ``bit_or``. Dense sets such as
offsets, seconds or window starts shrink by up to 64x before the shuffle, and values are
deduplicated without a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackpulse.functions.clock import floor_to_multiple

WORD_BITS = 64


def word_start(value: Column | str) -> Column:
    """Return the smallest integer covered by the bitmap word that contains ``value``."""
    return floor_to_multiple(value, WORD_BITS)


def bit_mask(value: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    bit_index = F.pmod(value, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
