"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, source_dir) and returns a DataFrame. `run` stores the
result of each stage as Parquet in the shared folder of `spark.checkpoint.dir` and reads
it again, so a lost executor never costs more than the stage at work. All stages but the
last return the columns of the documents.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from podium.llm import decontamination, neardup, packing, quality, templates
from podium.llm.jobs import table, vocabulary
from podium.sources.tables import shared_folder


def quality_rules(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the base rules and the trained classifier accept."""
    model = quality.train_quality_model(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return quality.keep_good(documents, model)


def line_dedup(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without recurring lines; those that held nothing else are gone."""
    kept = templates.drop_recurring_lines(documents).where("n_dropped = 0 OR text RLIKE '[^ \\\\t\\\\n\\\\r]'")
    return kept.select(*documents.columns)


def near_dedup(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8."""
    return neardup.keep_first_of_group(documents)


def decontaminate(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out."""
    return decontamination.cut_passages(documents, table(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack_documents(documents, Path(vocabulary("word_bpe_49k.json", None)).read_text(encoding="utf-8"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of `source_dir`; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, source_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
