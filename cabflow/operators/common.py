"""Generic helpers used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys group together.

    Written as ``row_number() == 1`` so Spark plans a partial top-1
    (``WindowGroupLimit``) before the shuffle: a key with many versions sends
    at most one row per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__rank_in_key"
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def scalar(df: DataFrame):
    """First column of a one-row aggregate as a Python value (None when empty)."""
    row = df.first()
    return None if row is None else row[0]
