"""Ready-to-run jobs over the text tables: each takes ``(spark, data_dir)``, works on
whole tables and returns the full result.

``data_dir`` holds one Parquet dataset per table: ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet``, ``labels.parquet``. The tokenizer file is taken from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm import (
    decontaminate,
    jaccard_join,
    line_runs,
    manifest,
    page_text,
    passages,
    phrases,
    quality_model,
    quality_rules,
    secret_scan,
    source_mix,
    token_store,
)
from returnlens.plans.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the text tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def store_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the documents' token ids in a fresh folder and return the digest of each, read back."""
    spark = documents.sparkSession
    folder = run_folder(spark, "token-store")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_store.write_token_store(documents, folder, tokenizer, END_ID)
    return token_store.token_digests(spark, folder)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in the packed format: place, number and checksum per document."""
    return store_tokens(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of each document."""
    return jaccard_join.near_duplicate_classes(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages."""
    return decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return source_mix.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return quality_rules.quality_report(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, by pattern and by guessing cost."""
    return secret_scan.secret_spans(read(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return line_runs.drop_repeated_lines(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.main_texts(read(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that each document shares with an earlier one."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def tampering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of each document, with a version of the manifest for one document in seven whose length was changed."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return manifest.documents_manifest(read(spark, data_dir, "documents"), altered, n_chars=F.col("n_chars") + 1)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a model of the labelled ones; one label in five is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return quality_model.quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), held_out)
