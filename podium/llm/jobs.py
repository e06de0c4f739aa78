"""The operators bound to the tables of a source folder.

Every job takes (spark, source_dir) and returns a DataFrame over the whole tables
`documents`, `labels` and `benchmark`. The jobs that need a public vocabulary file take
its path too; it defaults to a file in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import alignment, decontamination, jaccard, language_model, neardup, packing, phrases, quality, repeats, templates, tokencount, toxicity


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str, path: str | None) -> str:
    """The given path, or that of a file in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column) -> Column:
    """One of five folds by a checksum of the number's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as counts and a digest."""
    return repeats.remove_repeats(table(spark, source_dir, "documents"), with_text=False).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return neardup.near_duplicates(table(spark, source_dir, "documents"), size=3, percent=85)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, base verdict and classifier verdict of each document."""
    documents = table(spark, source_dir, "documents")
    return quality.score_quality(documents, quality.train_quality_model(documents, table(spark, source_dir, "labels")))


def token_counts(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document."""
    documents = table(spark, source_dir, "documents")
    costs = tokencount.learn_costs(documents, tokencount.pieces_of(vocabulary("piece_bpe_32k.model", vocabulary_path)))
    return tokencount.count_tokens(documents, costs)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def packed_sequences(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences."""
    tokenizer = Path(vocabulary("word_bpe_49k.json", vocabulary_path)).read_text(encoding="utf-8")
    return packing.pack_documents(table(spark, source_dir, "documents"), tokenizer)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of each document; a fifth of them is held out from training."""
    return language_model.score_texts(table(spark, source_dir, "documents"), fold(F.col("doc_id")) == 1)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document; labels of a fifth of them are held out from training."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id")) == 0
    return toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels.where(~held_out)), held_out)


def boilerplate_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without recurring lines."""
    return templates.drop_recurring_lines(table(spark, source_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, source_dir, "documents"))


def similar_text_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents connected by links of 90 % shared three-word shingles."""
    return jaccard.linked_components(table(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers overlap in each document."""
    tokenizer = Path(vocabulary("byte_bpe_50k.json", byte_vocabulary)).read_text(encoding="utf-8")
    model = Path(vocabulary("piece_bpe_32k.model", piece_vocabulary)).read_bytes()
    return alignment.align_tokens(table(spark, source_dir, "documents"), tokenizer, model)
