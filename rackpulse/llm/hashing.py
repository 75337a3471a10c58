"""Hashes that are the same in every process and on every machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 16
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def hash_columns(*values: Column | str) -> Column:
    """128 bits that identify values of any types, nulls included; enough for any corpus."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    record = F.struct(
        *(column.alias(str(place)) for place, column in enumerate(columns))
    )
    digest = F.substring(
        F.unhex(F.sha2(F.to_json(record, _LOSSLESS_JSON_OPTIONS), 256)),
        1,
        _DIGEST_BYTES,
    )
    # Known not to be null, a digest is not computed a second time for a join's null check.
    return F.coalesce(digest, F.lit(b""))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers in which every input bit moves every output bit."""
    # The shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)
