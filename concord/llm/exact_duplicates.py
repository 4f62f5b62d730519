"""Exact deduplication as a stream with disk-backed keyed state.

Every text is reduced to a digest and a locator (file and row) and written to
an inbox folder. A stream reads the inbox and keeps, for each digest, how
often it was seen and the identifier and locator of the row that stays. The
state lies in RocksDB, never expires, and survives restarts with the stream's
checkpoint; Spark adds up each task's rows first, so a text with copies in a
third of all rows costs one row per task. Where a digest was seen more than
once, the full bytes are looked up by their locators and compared.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.components import stored
from concord.session import scratch_path

INBOX = "doc_id long, content_file long, content_row long, digest string, text_sha256 string"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else every partition of the state reserves megabytes of disk ahead of its writes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def located(docs: DataFrame) -> DataFrame:
    """`docs` with the place of each row in its Parquet file: columns content_file (a hash of the path) and content_row.

    Frames that do not come straight from Parquet files are written to the shared folder first.
    """
    place = F.xxhash64("_metadata.file_path").alias("content_file"), F.col("_metadata.row_index").alias("content_row")
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return stored(docs, "documents").select("*", *place)


def _folded(batches):
    """The last column, a text's bytes, with A-Z in lower case."""
    for batch in batches:
        texts = [t.lower() if t else b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=batch.schema.names)


def _digests(batches, digits: int):
    for batch in _folded(batches):
        sha = [hashlib.sha256(t).hexdigest() for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([s[:digits] for s in sha], pa.string()), pa.array(sha, pa.string())],
            names=["doc_id", "content_file", "content_row", "digest", "text_sha256"],
        )


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def track_digests(spark: SparkSession, inbox: str, state: str) -> DataFrame:
    """Stream what is new in `inbox` through the keyed state under `state`: one row per digest seen so far.

    Columns: digest, group_size, keep (doc_id, content_file, content_row). Call it again with
    the same folders after more files arrived, or after a failure: the state
    goes on where it stood. Each batch writes the digests it changed into a
    folder of its own, so a batch that is run again replaces its first attempt.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/changed/batch={number}")

    seen = (
        spark.readStream.schema(INBOX)
        .parquet(inbox)
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "content_file", "content_row")).alias("keep"))
    )
    with _settings(spark, STATE_SETTINGS):
        query = (
            seen.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    changed = spark.read.schema("digest string, group_size long, keep struct<doc_id: long, content_file: long, content_row: long>, batch long")
    return changed.parquet(f"{state}/changed").groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max_by("keep", "group_size").alias("keep"))


def exact_duplicates(docs: DataFrame, digest_digits: int = 64) -> DataFrame:
    """Group equal texts: (doc_id, keep_id, group_size, kept, text_sha256, content_file, content_row), one row per input row.

    `docs` needs doc_id and text. Texts are equal when their bytes are after
    lower-casing A-Z; null counts as empty. The row with the largest doc_id
    stays (a null doc_id is the smallest; among rows that repeat it, one
    stays). text_sha256 is the digest of the lower-cased text, and the last
    two columns are the row's place as given by `located`. `digest_digits` shortens the key
    of the state; texts that then share a key are told apart by their bytes.
    """
    spark = docs.sparkSession
    docs = located(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")))
    inbox, state = scratch_path(spark, "digest-inbox"), scratch_path(spark, "digest-state")
    docs.select("doc_id", "content_file", "content_row", "text").mapInArrow(lambda batches: _digests(batches, digest_digits), INBOX).write.parquet(inbox)
    arrived = spark.read.schema(INBOX).parquet(inbox)
    groups = stored(track_digests(spark, inbox, state), "digest-groups")

    hits = arrived.join(groups.where("group_size > 1").select("digest"), "digest").select("digest", "content_file", "content_row")
    texts = docs.select("content_file", "content_row", "text").join(hits, ["content_file", "content_row"]).select("content_file", "content_row", "digest", "text")
    texts = texts.mapInArrow(_folded, "content_file long, content_row long, digest string, text binary")
    clashes = stored(texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest"), "clashes")
    decided = arrived.join(groups, "digest", "left")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest").join(arrived.select("content_file", "content_row", "doc_id"), ["content_file", "content_row"])
        own = apart.groupBy("digest", "text").agg(F.count("*").alias("own_size"), F.max(F.struct("doc_id", "content_file", "content_row")).alias("own_keep"))
        own = apart.join(own, ["digest", "text"]).select("content_file", "content_row", "own_size", "own_keep")
        decided = decided.join(own, ["content_file", "content_row"], "left").withColumns(
            {"group_size": F.coalesce("own_size", "group_size"), "keep": F.coalesce("own_keep", "keep")}
        )
    return decided.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("keep.content_file") == F.col("content_file")) & (F.col("keep.content_row") == F.col("content_row"))).alias("kept"),
        "text_sha256",
        "content_file",
        "content_row",
    )
