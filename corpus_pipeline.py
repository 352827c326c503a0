"""The corpus pipeline: from raw documents to token ids ready for training.

``STAGES`` lists the stages in order. Each function takes ``(spark, documents,
data_dir)`` and returns the documents it keeps, with their columns unchanged; the
last returns one row per stored document. :func:`run` writes each stage's result
as Parquet and hands the stored rows to the next, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.llm import jobs
from returnlens.llm.decontaminate import drop_contaminated
from returnlens.llm.jaccard_join import keep_one_per_class
from returnlens.llm.quality_rules import keep_good_documents
from returnlens.llm.source_mix import take_mix
from returnlens.plans.workspace import materialise, run_folder


def quality_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return keep_good_documents(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_per_class(documents)


def decontamination(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark in ``data_dir``."""
    return drop_contaminated(documents, jobs.read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target weight."""
    return take_mix(documents)


def token_ids(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Store the token ids of all documents; one row per stored document."""
    return jobs.store_tokens(documents)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the last stage's rows."""
    folder = run_folder(spark, "corpus-pipeline")
    documents = jobs.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = materialise(stage(spark, documents, data_dir), f"{folder}/stage-{number}")
    return documents
