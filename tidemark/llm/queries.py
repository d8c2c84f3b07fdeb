"""The training-data operators over the tables of one input folder.

Each function reads the whole table that its operator is meant for and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, extraction, language, lines, packing, quality, secrets, simhash, warc, whitening
from tidemark.llm.common import read


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC records and report what each record holds."""
    return warc.page_digests(read(spark, base, "pages"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document are passages of the benchmark."""
    return decontaminate.contamination_report(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document, and how many look live."""
    return secrets.secret_report(read(spark, base, "documents"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.group_report(read(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Chances that each document is poor or toxic, and whether it is rejected."""
    return quality.quality_report(read(spark, base, "documents"), read(spark, base, "labels"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text without the passages that an earlier document has."""
    return lines.deduplicated_lines(read(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document."""
    return language.predicted_languages(read(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of each piece of each document in the training sequences."""
    return packing.packed_pieces(read(spark, base, "documents"), tokenizer_path())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each page, without its site's template."""
    return extraction.page_texts(read(spark, base, "pages"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """First principal components of each embedding, all with deviation one."""
    return whitening.whitened_components(read(spark, base, "embeddings"))
