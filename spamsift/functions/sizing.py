"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table shipped whole to every task: a few hundred MB of
# 100-float vectors at most.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave it to a
    shuffle join (and AQE) so a large vocabulary never floods executors."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
