"""Top-k with explicit tie-breaks and NULL placement, so answers are
deterministic.  ``orderBy(...).limit(k)`` plans as a single
TakeOrderedAndProject: each partition keeps its own k best rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, tie_keys: Sequence[str],
          nulls_first: bool = False) -> DataFrame:
    m = F.col(metric).desc_nulls_first() if nulls_first else F.col(metric).desc_nulls_last()
    return df.orderBy(m, *[F.col(c).asc_nulls_last() for c in tie_keys]).limit(k)


def sort_small(df: DataFrame, order: Sequence) -> DataFrame:
    """Sort a result whose size is bounded by its keys, not by the data
    (months x licensees, a 25-row cache) in one task, skipping the sampling
    job a range-partitioned global sort needs."""
    return df.coalesce(1).sortWithinPartitions(*order)
