"""From raw documents to training sequences, in five stages.

Each stage works on the documents that the one before it kept, and all but the
last return the columns of `documents`. A stage's result is written as Parquet
and read again for the next one, so a failed run can go on from the last stage.

Extra columns stay as they are, whatever their names. An empty table stays
empty. Null texts go at the first stage. Rows without a doc_id stay until the end
unless their text equals another one. Texts count whole, however long. Of rows
that repeat a doc_id and its text one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.components import stored
from concord.llm.decontamination import contaminated_documents
from concord.llm.exact_duplicates import exact_duplicates, located
from concord.llm.language import UNKNOWN, language_column, train_language_model
from concord.llm.near_duplicates import near_duplicates
from concord.llm.packing import packed_sequences
from concord.llm.queries import table, word_tokenizer_file

#: A document stays if its most likely language has at least this probability.
LANGUAGE_SCORE = 0.5
#: Documents are similar if their word shingles overlap by this many percent.
SIMILAR = 80


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a recognised language; texts that are null or hold no letter go."""
    found = language_column(docs, train_language_model(docs)).alias("found")
    known = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LANGUAGE_SCORE)
    return docs.select(F.struct("*").alias("document"), found).where(known).select("document.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of equal texts, the one with the largest doc_id."""
    place = ["content_file", "content_row"]
    source = located(docs.select(F.struct("*").alias("document")))
    return source.join(exact_duplicates(docs).where("not kept").select(place), place, "left_anti").select("document.*")


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return docs.join(near_duplicates(docs, SIMILAR).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated_documents(docs, table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packed_sequences(docs, word_tokenizer_file())


STAGES = [
    ("known_language", known_language),
    ("one_of_equal_texts", one_of_equal_texts),
    ("one_of_similar_texts", one_of_similar_texts),
    ("without_benchmarks", without_benchmarks),
    ("sequences", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate results go to the shared folder."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
