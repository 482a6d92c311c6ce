"""From raw documents to packed training batches.

Each stage takes (spark, docs, sf_dir), works on everything its predecessor
kept, and returns a DataFrame that is written as Parquet and read again as the
documents of the next stage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.common import saved
from cabflow.llm.exact_dedup import drop_exact_copies
from cabflow.llm.near_dedup import drop_near_copies
from cabflow.llm.packing import pack_documents
from cabflow.llm.pseudonyms import pseudonymise
from cabflow.llm.queries import documents
from cabflow.llm.token_files import tokenizer_file
from cabflow.llm.toxicity import drop_toxic
from cabflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str | None = None) -> DataFrame:
    """Without a ``key`` a random one is drawn, so that runs can't be linked or undone."""
    return pseudonymise(docs, key or secrets.token_hex(32)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("personal data", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """All stages, from the table ``documents`` to its batches; ``key`` is that of the pseudonyms."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"key": key} if stage is with_pseudonyms else {}
        docs = saved(stage(spark, docs, sf_dir, **options), name.replace(" ", "-"))
    return docs
