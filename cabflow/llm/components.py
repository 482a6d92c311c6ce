"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """id and root (smallest id of its component) for every id in ``links``.

    Each turn gives every node the smallest label among its neighbours and
    itself, and then the label of that label, so long chains shorten by half
    each time. Labels are written to the shared folder between turns.
    """
    pair = F.array(F.struct(F.col(a).alias("u"), F.col(b).alias("v")), F.struct(F.col(b).alias("u"), F.col(a).alias("v")), F.struct(F.col(a).alias("u"), F.col(a).alias("v")), F.struct(F.col(b).alias("u"), F.col(b).alias("v")))
    edges = saved(links.select(F.explode(pair).alias("e")).select("e.u", "e.v"), "links")
    labels = saved(edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("root")), "labels")
    before = None
    while True:
        now = labels.agg(F.bit_xor(F.xxhash64("id", "root"))).first()[0]
        if now == before:
            return labels
        before = now
        near = edges.join(labels.select(F.col("id").alias("v"), "root"), "v").groupBy(F.col("u").alias("id")).agg(F.min("root").alias("near"))
        jump = labels.select(F.col("id").alias("near"), "root")
        labels = saved(near.join(jump, "near").select("id", "root"), "labels")
