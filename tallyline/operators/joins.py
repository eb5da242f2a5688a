"""Joins against a side that is expected to be small, with its size checked.

A broadcast saves the shuffle of the large side, which also protects it from
skewed keys.  The small side is counted first; only under ``max_rows`` is it
broadcast, otherwise the join is left to the planner (sort-merge with AQE's
skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast (a few tens of MB for the narrow sides joined here).
DEFAULT_BROADCAST_ROWS = 500_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` if it has at most ``max_rows`` rows."""
    keys = [on] if isinstance(on, str) else list(on)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    return big.join(small, keys, how)
