"""Load raw extract lines (the landing zone) into typed, length-checked customer snapshots.

Lines delivered more than once (same record_no) count once. A line is
rejected with the first failing reason: unknown system, a value over its
length limit (unless the excess is only U+0020 spaces), or an unreadable
update time. Everything else is loaded raw: keys, emails and statuses are not
assessed here; the reconciliation checks report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.rules import is_present

# Column length limits of the customer tables, in characters.
LENGTH_LIMITS = (("customer_id", 20), ("name", 100), ("email", 255), ("city", 100), ("status", 20))

# Accepted update-time text: yyyy-MM-dd, a space or 'T', HH:mm:ss, optional fraction of up to six digits.
UPDATED_AT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

SYSTEMS = ("A", "B")


def unique_lines(landing: DataFrame) -> DataFrame:
    """One row per record_no; redelivered copies are identical, so any copy will do."""
    return landing.dropDuplicates(["record_no"])


def _too_long(c: str, limit: int) -> Column:
    return F.length(F.rtrim(F.col(c), F.lit(" "))) > F.lit(limit)


def parsed_updated_at(c: str | Column = "updated_at") -> Column:
    """The text as TIMESTAMP_NTZ; null for null, empty or unreadable text."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(UPDATED_AT_PATTERN), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def reject_reason() -> Column:
    """The first reason a line cannot be loaded, or null."""
    reason = F.when(~F.coalesce(F.col("system").isin(*SYSTEMS), F.lit(False)), F.lit("unknown_system"))
    for c, limit in LENGTH_LIMITS:
        reason = reason.when(F.coalesce(_too_long(c, limit), F.lit(False)), F.lit(f"too_long_{c}"))
    has_time = F.col("updated_at").isNotNull() & (F.col("updated_at") != "")
    return reason.when(has_time & parsed_updated_at("updated_at").isNull(), F.lit("bad_updated_at"))


def checked_lines(landing: DataFrame) -> DataFrame:
    return unique_lines(landing).withColumn("reason", reject_reason())


def quarantine(landing: DataFrame) -> DataFrame:
    """(record_no, batch_id, reason) of every line that cannot be loaded."""
    return checked_lines(landing).where(F.col("reason").isNotNull()).select("record_no", "batch_id", "reason")


def _cut(c: str, limit: int) -> Column:
    return F.when(F.length(F.col(c)) > limit, F.substring(F.col(c), 1, limit)).otherwise(F.col(c)).alias(c)


def loadable(landing: DataFrame) -> DataFrame:
    """Typed snapshot rows of every accepted line: record_no, source_system, id and the six customer columns.

    The surrogate id is the line's record_no: unique over both systems, and the
    same on every retry or reload of the same lines.
    """
    return _loaded(landing, "record_no")


def _loaded(landing: DataFrame, *keep: str) -> DataFrame:
    return (
        checked_lines(landing)
        .where(F.col("reason").isNull())
        .select(
            *keep,
            F.col("system").alias("source_system"),
            F.col("record_no").alias("id"),
            *[_cut(c, n) for c, n in LENGTH_LIMITS],
            parsed_updated_at("updated_at").alias("updated_at"),
        )
    )


def newest_extracts(landing: DataFrame) -> DataFrame:
    """Snapshot rows of both systems as their newest extracts state them.

    Of the loaded lines of a system and usable key only those of one extract stay:
    the last received, of several at once the one with the greatest batch_id. Lines
    with an unusable key all stay. The order and repetition of deliveries don't matter.
    """
    lines = _loaded(landing, "received_at", "batch_id").withColumn("extract", F.struct("received_at", "batch_id"))
    keys = ["source_system", "customer_id"]
    usable = lines.where(is_present("customer_id"))
    newest = usable.groupBy(*keys).agg(F.max("extract").alias("extract"))
    kept = usable.join(newest, [*keys, "extract"], "left_semi").unionByName(lines.where(~is_present("customer_id")))
    return kept.drop("extract", "received_at", "batch_id")


def duplicate_batches(landing: DataFrame) -> DataFrame:
    """Batches delivered more than once: distinct lines and the largest number of copies of a line."""
    per_line = landing.groupBy("batch_id", "record_no").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("copies").alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def conform(records: DataFrame) -> DataFrame:
    """Customer records in table order and types, for loads that must not drop rows.

    An absent column is an error (raised when the plan is built); extra columns
    are dropped. A value longer than its limit fails the job unless the excess
    is only U+0020 spaces, in which case it is cut to the limit. Use
    `quarantine` / `loadable` instead to set such rows aside.
    """
    missing = [c for c in ("customer_id", "name", "email", "city", "status", "updated_at") if c not in records.columns]
    if missing:
        raise ValueError(f"records lack columns: {missing}")
    checked = []
    for c, limit in LENGTH_LIMITS:
        value = F.col(c).cast("string")
        too_long = F.coalesce(F.length(F.rtrim(value, F.lit(" "))) > limit, F.lit(False))
        fitted = F.when(F.length(value) > limit, F.substring(value, 1, limit)).otherwise(value)
        message = F.concat(F.lit(f"{c} longer than {limit} characters: "), value)
        checked.append(F.when(too_long, F.raise_error(message).cast("string")).otherwise(fitted).alias(c))
    return records.select(*checked, F.col("updated_at").cast("timestamp_ntz").alias("updated_at"))


def batch_quality(landing: DataFrame) -> DataFrame:
    """Per extract batch: distinct lines, lines loaded and rejected (by reason family), and the most copies of a line."""
    per_line = landing.groupBy("batch_id", "record_no").agg(F.count(F.lit(1)).alias("copies"))
    reasons = checked_lines(landing).select("batch_id", "reason")
    per_batch = reasons.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason") == "unknown_system").alias("unknown_system"),
        F.count_if(F.col("reason").startswith("too_long_")).alias("too_long"),
        F.count_if(F.col("reason") == "bad_updated_at").alias("bad_updated_at"),
    )
    copies = per_line.groupBy("batch_id").agg(F.max("copies").alias("deliveries"))
    return per_batch.join(copies, "batch_id")
