"""Text rendering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals_half_up(x: Column) -> Column:
    """Render a double with two decimals, rounding half up.

    NaN renders as ``NaN`` and null as ``null``. The value goes through
    ``decimal`` first so the rounding is decimal, not binary.
    """
    rounded = F.round(x.try_cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .otherwise(rounded.cast("string"))
    )
