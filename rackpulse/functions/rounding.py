"""The two methods reports use to round to two decimal places, with ties away from zero.

They differ on values such as 0.015, whose nearest double is just below the midpoint: its binary
value rounds to 0.01, while its decimal representation rounds to 0.02.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_binary(number: Column) -> Column:
    """Round the exact binary value of a double within the range of a 32-bit float.

    Rounding error from multiplying by 100 only matters when the product ends in exactly .5. The
    sign of that error then breaks the tie. The error is computed exactly by scaling the high 24
    bits and the remaining low bits of the number separately (Dekker, 1971).
    """
    magnitude = F.abs(number)
    scaled = magnitude * 100
    high_part = magnitude.cast("float").cast("double")
    error = (high_part * 100 - scaled) + (magnitude - high_part) * 100
    nearest = F.rint(scaled)
    hundredths = (
        F.when(F.abs(scaled - nearest) != 0.5, nearest)
        .when(error < 0, scaled - 0.5)
        .otherwise(scaled + 0.5)
    )
    return F.signum(number) * hundredths / 100


def round_decimal(number: Column) -> Column:
    """Round the shortest decimal representation of a double.

    Spark's ``round`` converts every input to a decimal string. Most samples already have two
    decimal places and skip that conversion.
    """
    return F.when(F.rint(number * 100) / 100 == number, number).otherwise(
        F.round(number, 2)
    )
