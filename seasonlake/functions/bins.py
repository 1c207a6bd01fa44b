"""Equal-width histogram bins. A bin includes its lower edge, and edges are multiples of the width."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BIN_COUNT = 25


def bin_start(value: Column, width: float) -> Column:
    """Round ``value`` down to the nearest multiple of ``width``."""
    if width <= 0:
        raise ValueError(f"A bin width must be positive, not {width}.")
    if isinstance(width, int):
        floored = F.floor(value)
        return floored - F.pmod(floored, F.lit(width))
    # Round to absorb floating-point error: 0.3 / 0.1 is slightly below 3 and would fall into the previous bin.
    return F.round(F.floor(F.round(value / width, 9)) * width, 12)


def nice_bin_width(
    low: float | None, high: float | None, *, whole: bool = True
) -> float:
    """Return the smallest width (1, 2 or 5 times a power of ten) covering the range in ``DEFAULT_BIN_COUNT`` steps.

    Returns 1 for an empty or constant column. If ``whole`` is set, the width is at least 1.
    """
    if low is None or high is None or low == high:
        return 1
    min_width = float(high - low) / DEFAULT_BIN_COUNT
    if whole and min_width <= 1:
        return 1
    magnitude = 10 ** math.floor(math.log10(min_width))
    return next(
        factor * magnitude
        for factor in (1, 2, 5, 10)
        if factor * magnitude >= min_width
    )
