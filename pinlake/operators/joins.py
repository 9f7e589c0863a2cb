"""Join helpers that broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be shipped whole to every task. Lineage
# edges, commit lists and run keys are metadata far below this bound.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its measured row count is within bound.

    Beyond the bound the hint is left off and Spark plans a shuffle join,
    which adaptive execution may still convert or split for skew. The count
    runs one small job; callers pass frames that are already materialised or
    cheap to recompute.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df



def hinted(df: DataFrame, known_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint from a row count already known exactly (no extra job)."""
    return F.broadcast(df) if known_rows <= max_rows else df
