"""Corpus jobs over a folder of tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.byte_bpe import encode_documents
from cabflow.llm.common import prepare
from cabflow.llm.exact_dedup import exact_groups
from cabflow.llm.license_scan import scan_licenses
from cabflow.llm.middle import fill_in_middle, restored
from cabflow.llm.near_dedup import near_groups
from cabflow.llm.packing import pack_documents
from cabflow.llm.pseudonyms import pseudonymise
from cabflow.llm.quality import fit_quality, score_quality
from cabflow.llm.repeats import without_repeats
from cabflow.llm.token_files import read_token_files, tokenizer_file, write_token_files
from cabflow.llm.toxicity import fit_toxicity, score_toxicity
from cabflow.session import new_work_dir
from cabflow.sources.tables import read_table


def fold(parts: int) -> Column:
    """A stable number below ``parts`` for each doc_id, to hold out documents by."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "documents")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to binary files, read them back and describe them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, folder).drop("file")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), fold(5) != 0)
    return score_toxicity(docs, model).select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return encode_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside the held-out quarter."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), fold(4) != 2)
    return score_quality(docs, model).select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_groups(documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal values replaced by linked pseudonyms.

    Without a ``key`` a random one is drawn, so that runs can't be linked or undone.
    """
    return pseudonymise(documents(spark, data_dir), key or secrets.token_hex(32))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_groups(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents declare."""
    return scan_licenses(documents(spark, data_dir))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into sequences and packed into training batches."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, and the texts rebuilt from that."""
    made = fill_in_middle(documents(spark, data_dir))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stand in an earlier place."""
    return without_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
