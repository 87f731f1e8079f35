"""Named queries of the corpus operators over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm import block_repeats, hidden_markov, language, licenses, near_duplicates, packing, phrase_index, secrets, \
    suffix_repeats
from citystream.sources.tables import read_table


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return suffix_repeats.repeated_bytes_report(read_table(spark, sf_dir, "documents"))


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return block_repeats.repeated_words_report(read_table(spark, sf_dir, "documents"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credential candidates of each document, and which of them look live."""
    return secrets.secret_report(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labels."""
    return language.language_report(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packing_report(packing.pack(read_table(spark, sf_dir, "documents")))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a phrase of a benchmark item."""
    return phrase_index.contamination_report(read_table(spark, sf_dir, "documents"),
                                             read_table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return licenses.license_scan(read_table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a language model learned from four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return hidden_markov.likelihoods(read_table(spark, sf_dir, "documents"), fold != 1)
