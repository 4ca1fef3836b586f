"""First-arrival deduplication.

Batch form: one aggregation keyed on the dedup key that keeps the row with
the smallest arrival order. It is a hash/sort aggregate with a map-side
partial step, so a hot key (one id re-sent millions of times) is reduced to
one row per map task before the shuffle, and no task ever holds all copies
of a key.

The streaming forms live in :mod:`hazardlake.streaming.state`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("kafka_timestamp", "partition", "offset")


def first_arrival(df: DataFrame, keys: Sequence[str] = ("id",),
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are smallest.

    Column order and types are kept. The kept row's fields are returned
    unchanged, even if a later copy is a revision with other values.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    kept = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_kept")))
    return kept.select(*keys, "_kept.*").select(*df.columns)
