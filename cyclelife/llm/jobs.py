"""Jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cyclelife.llm import (
    bit_codes,
    exact_dedup,
    jaccard_join,
    main_text,
    mixing,
    packing,
    personal_data,
    phrases,
    ranked_search,
    substring_dedup,
    toxicity,
    vector_search,
)
from cyclelife.llm.tables import load


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(load(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    return toxicity.toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(load(spark, tables_dir, "documents"), vocabulary)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mixed_sizes(load(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_dedup.copies(load(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words from earlier ones."""
    return substring_dedup.remove_repeats(load(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.similar_groups(load(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or a term that discloses it."""
    return personal_data.span_table(personal_data.find(load(spark, tables_dir, "documents")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector."""
    return vector_search.top_k(load(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors found nearest by cosine, for every fiftieth vector."""
    return bit_codes.neighbours(load(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find those that give it away."""
    return ranked_search.ranked(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, the phrases whose words go together most."""
    return phrases.collocations(load(spark, tables_dir, "documents"))
