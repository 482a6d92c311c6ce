"""Comparing two versions of the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.star import DIM_KEYS


def dimension_diff(name: str, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys present on one side only ('incremental_only' / 'rebuild_only') or
    with different non-stamp attributes ('different'); NULL keys match."""
    attrs = [c for c in left.columns if c not in (key, "updated_ts")]
    l = left.select(F.col(key).alias("__k"), F.struct(*attrs).alias("__l"), F.lit(True).alias("__in_l"))
    r = right.select(F.col(key).alias("__rk"), F.struct(*attrs).alias("__r"), F.lit(True).alias("__in_r"))
    joined = l.join(r, l["__k"].eqNullSafe(r["__rk"]), "full_outer")
    side = (
        F.when(F.col("__in_r").isNull(), F.lit("incremental_only"))
        .when(F.col("__in_l").isNull(), F.lit("rebuild_only"))
        .when(~F.col("__l").eqNullSafe(F.col("__r")), F.lit("different"))
    )
    return joined.select(
        F.lit(name).alias("dimension"),
        F.coalesce(F.col("__k"), F.col("__rk")).cast("string").alias("key_value"),
        side.alias("side"),
    ).filter(F.col("side").isNotNull())


def star_diff(incremental: dict[str, DataFrame], rebuild: dict[str, DataFrame]) -> DataFrame:
    """Differences of all four dimensions between an incremental and a rebuilt star."""
    out = None
    for name, key in DIM_KEYS.items():
        part = dimension_diff(name, incremental[name], rebuild[name], key)
        out = part if out is None else out.unionByName(part)
    return out
