"""Jobs over the corpus tables: each takes the session and the folder of the tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.clusters import centroid_clusters
from concord.llm.decontamination import contaminated_documents
from concord.llm.exact_duplicates import exact_duplicates
from concord.llm.language import language_column, train_language_model
from concord.llm.lexical_search import ranked_documents
from concord.llm.licenses import license_scan
from concord.llm.main_text import main_text
from concord.llm.near_duplicates import near_duplicates
from concord.llm.packing import packed_sequences
from concord.llm.token_counts import piece_scores, token_count_column
from concord.llm.toxicity import THRESHOLD, toxicity_column, train_toxicity


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_tokenizer_file() -> str:
    """A lower-casing tokenizer that drops white space, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int):
    """A number from 0 to parts - 1 for each document, from its doc_id; folds keep rows for testing out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; held_out marks the rest."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(5) == 0
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(docs, model).alias("found")).select("doc_id", "held_out", "found.*")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packed_sequences(table(spark, base_dir, "documents"), word_tokenizer_file())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return near_duplicates(table(spark, base_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contaminated_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary of 32,000 pieces."""
    docs = table(spark, base_dir, "documents")
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", token_count_column(docs, scores).alias("n_tokens"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones; held_out marks the rest."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(4) == 2
    model = train_toxicity(table(spark, base_dir, "labels").where(~held_out), docs.where(~held_out))
    score = F.col("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (score >= THRESHOLD).cast("int"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license statements of every document."""
    return license_scan(table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(table(spark, base_dir, "pages"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding vector with 64 usable components."""
    return centroid_clusters(table(spark, base_dir, "embeddings"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
