"""Data-quality profiles of the two customer systems.

These reports explain the reconciliation findings: where unusable or
non-canonical keys come from, which fields are empty, which domains carry bad
emails, how far apart the systems' update times are. All are aggregations
with partial (map-side) aggregation; none joins raw rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from concord.functions.rules import (
    CUSTOMER,
    CUSTOMER_COLUMNS,
    Spec,
    email_ok,
    first_failure,
    is_blank,
    key_usable,
)
from concord.functions.timing import micros_between
from concord.operators import detect
from concord.operators.keys import SIDE, comparable, key_counts, key_grid, tag_sources

# Unicode White_Space characters (tab, LF, VT, FF, CR, space, NEL, no-break space and the
# other Unicode spaces), in Java / RE2 regex syntax and as a Python regex class.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
PY_UNICODE_SPACE_CLASS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_PY_EDGE_SPACE = re.compile(f"^{PY_UNICODE_SPACE_CLASS}+|{PY_UNICODE_SPACE_CLASS}+$")

# Canonical customer key: upper-case 'CUST-' and five or more ASCII digits, nothing else.
CANONICAL_KEY_PATTERN = r"\ACUST-[0-9]{5,}\z"


def _both_sides(df: DataFrame) -> DataFrame:
    """Left-join a per-system result onto the two system tags so an empty side still appears."""
    sides = df.sparkSession.createDataFrame([("A",), ("B",)], f"{SIDE} STRING")
    return F.broadcast(sides).join(df, SIDE, "left")


def record_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two rows: rows loaded into A and into B (0 for an empty table)."""
    tagged = tag_sources(a.select(F.lit(1).alias("one")), b.select(F.lit(1).alias("one")))
    counts = tagged.agg(
        F.count_if(F.col(SIDE) == "A").alias("A"), F.count_if(F.col(SIDE) == "B").alias("B")
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("A").alias(SIDE), F.col("A").alias("record_count")),
                F.struct(F.lit("B").alias(SIDE), F.col("B").alias("record_count")),
            )
        )
    )


def noncanonical_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Usable keys that are not 'CUST-' plus at least five digits, with their row counts."""
    counts = key_counts(a, b, spec)
    return counts.where(~F.col(spec.key).rlike(CANONICAL_KEY_PATTERN))


def data_quality_scorecard(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Per system: rows, unusable keys, duplicated keys and first-failed-rule counts."""
    cols = [spec.key, "email", "status"]
    tagged = tag_sources(a.select(*cols), b.select(*cols))
    reason = first_failure(spec).getField("reason")
    per_key = tagged.groupBy(SIDE, spec.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(reason == "missing_email").alias("me"),
        F.count_if(reason == "malformed_email").alias("mf"),
        F.count_if(reason == "invalid_status").alias("st"),
    )
    usable = key_usable(spec)
    n = F.col("n")
    per_side = per_key.groupBy(SIDE).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~usable, n).otherwise(0)).alias("unusable_key_rows"),
        F.count_if(usable & (n > 1)).alias("duplicate_keys"),
        F.sum(F.when(usable & (n > 1), n).otherwise(0)).alias("rows_in_duplicates"),
        F.sum("me").alias("missing_email"),
        F.sum("mf").alias("malformed_email"),
        F.sum("st").alias("invalid_status"),
    )
    out = _both_sides(per_side)
    metrics = ["rows", "unusable_key_rows", "duplicate_keys", "rows_in_duplicates",
               "missing_email", "malformed_email", "invalid_status"]
    return out.select(SIDE, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def field_completeness(a: DataFrame, b: DataFrame, fields=CUSTOMER_COLUMNS) -> DataFrame:
    """Per system and field: table rows, null values and blank (U+0020-only or empty) values."""
    tagged = tag_sources(a.select(*fields), b.select(*fields))
    dtypes = dict(a.select(*fields).dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"n_{f}"))
        blank = (F.col(f).isNotNull() & is_blank(f)) if dtypes[f] == "string" else F.lit(False)
        aggs.append(F.count_if(blank).alias(f"b_{f}"))
    per_side = _both_sides(tagged.groupBy(SIDE).agg(*aggs))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), z("rows").alias("rows"), z(f"n_{f}").alias("nulls"), z(f"b_{f}").alias("blanks"))
            for f in fields
        ]
    )
    return per_side.select(SIDE, F.inline(rows))


def email_domain(c: str | Column = "email") -> Column:
    """Lower-cased text after the last '@'; null when the email is null or has no '@'."""
    e = F.col(c) if isinstance(c, str) else c
    return F.when(e.contains("@"), F.lower(F.substring_index(e, "@", -1)))


def email_domain_profile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per system and email domain: rows and rows whose email is blank or malformed."""
    tagged = tag_sources(a.select("email"), b.select("email"))
    return tagged.groupBy(SIDE, email_domain("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~email_ok("email")).alias("invalid_emails")
    )


def status_distribution(a: DataFrame, b: DataFrame) -> DataFrame:
    """Raw status values (exact, null as a group) with their row counts in A and in B."""
    tagged = tag_sources(a.select("status"), b.select("status"))
    return tagged.groupBy("status").agg(
        F.count_if(F.col(SIDE) == "A").alias("rows_a"), F.count_if(F.col(SIDE) == "B").alias("rows_b")
    )


_MICROS = {"1s": 1_000_000, "1m": 60_000_000, "1h": 3_600_000_000, "1d": 86_400_000_000}


def update_lag_profile(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Comparable pairs bucketed by how far apart their updated_at values are, and which side is newer."""
    grid = key_grid(a, b, spec, with_rows=True, fields=["updated_at"]).where(comparable())
    ta, tb = F.col("row_a.updated_at"), F.col("row_b.updated_at")
    bucket = _lag_bucket(ta, tb)
    newer = F.when(ta > tb, "A").when(tb > ta, "B")
    return grid.groupBy(bucket.alias("bucket"), newer.alias("newer_side")).agg(F.count(F.lit(1)).alias("pairs"))


def _lag_bucket(ta: Column, tb: Column) -> Column:
    d = F.abs(micros_between(tb, ta))
    return (
        F.when(ta.isNull() | tb.isNull(), "null")
        .when(d == 0, "equal")
        .when(d < _MICROS["1s"], "<1s")
        .when(d < _MICROS["1m"], "<1m")
        .when(d < _MICROS["1h"], "<1h")
        .when(d < _MICROS["1d"], "<1d")
        .when(d < 30 * _MICROS["1d"], "<30d")
        .otherwise(">=30d")
    )


def field_drift_by_source_lag(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Per update-time gap bucket and compared field (updated_at excluded): pairs, mismatches and their rate.

    Stale copies show up as mismatches concentrated in the large-gap buckets;
    real conflicts show up even where both systems were updated together.
    """
    grid = key_grid(a, b, spec, with_rows=True).where(comparable())
    bucket = _lag_bucket(F.col("row_a.updated_at"), F.col("row_b.updated_at"))
    fields = [f for f in spec.compare if f != "updated_at"]
    per_pair = grid.select(
        bucket.alias("bucket"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        (~F.col(f"row_a.{f}").eqNullSafe(F.col(f"row_b.{f}"))).cast("int").alias("differs"),
                    )
                    for f in fields
                ]
            )
        ),
    )
    return per_pair.groupBy("bucket", "field").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("differs").cast("bigint").alias("mismatches"),
        (F.sum("differs") / F.count(F.lit(1))).alias("mismatch_rate"),
    )


def mismatch_recency(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Per mismatching key: sorted differing fields and the side updated later."""
    grid = key_grid(a, b, spec, with_rows=True).where(comparable())
    diffs = [F.when(~F.col(f"row_a.{f}").eqNullSafe(F.col(f"row_b.{f}")), F.lit(f)) for f in spec.compare]
    fields = F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull()))
    ta, tb = F.col("row_a.updated_at"), F.col("row_b.updated_at")
    newer = F.when(ta.isNull() | tb.isNull(), None).when(ta > tb, "A").when(tb > ta, "B").otherwise("same")
    return grid.select(spec.key, fields.alias("fields"), newer.alias("newer_side")).where(F.size("fields") > 0)


def near_miss_form(c: str | Column) -> Column:
    """Normal form for near-miss matching: Unicode-trimmed, upper-cased, CUST- digits without leading zeros."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.upper(F.regexp_replace(c, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""))
    digits = F.regexp_extract(trimmed, r"\ACUST-([0-9]+)\z", 1)
    return F.when(
        trimmed.rlike(r"\ACUST-[0-9]+\z"),
        F.concat(F.lit("CUST-"), F.regexp_replace(digits, r"^0+(?=[0-9])", "")),
    ).otherwise(trimmed)


def near_miss_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Pairs of keys missing on opposite sides whose normal forms are equal."""
    miss = detect.missing(a, b, spec)
    in_a = miss.where(F.col("issue_type") == "MISSING_IN_B").select(
        F.col(spec.key).alias("key_in_a"), near_miss_form(spec.key).alias("form")
    )
    in_b = miss.where(F.col("issue_type") == "MISSING_IN_A").select(
        F.col(spec.key).alias("key_in_b"), near_miss_form(spec.key).alias("form")
    )
    return in_a.join(in_b, "form").select("key_in_a", "key_in_b")


def duplicate_conflicts(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Per duplicated key: row count and number of distinct versions (identical copies give 1)."""
    cols = [spec.key, *spec.compare]
    tagged = tag_sources(a.select(*cols), b.select(*cols)).where(key_usable(spec))
    versions = tagged.groupBy(SIDE, *cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(SIDE, spec.key)
        .agg(F.sum("copies").alias("record_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("record_count") > 1)
    )


def top_by_count(counts: DataFrame, group: str, key: str, count: str, k: int = 10) -> DataFrame:
    """Top-k rows per group by count descending, ties by key ascending (byte order).

    The `row_number() <= k` filter lets Spark insert a partial window group
    limit before the shuffle, so each map task ships at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), key, count)
    )


def top_repeated_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, k: int = 10) -> DataFrame:
    """The k most repeated usable keys per system."""
    return top_by_count(key_counts(a, b, spec), SIDE, spec.key, "record_count", k)


def key_outcome_summary(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Usable keys counted by (rows in A, rows in B), each capped at 2."""
    grid = key_grid(a, b, spec)
    return grid.groupBy(
        F.least(F.col("rows_in_a"), F.lit(2)).cast("int").alias("rows_in_a"),
        F.least(F.col("rows_in_b"), F.lit(2)).cast("int").alias("rows_in_b"),
    ).agg(F.count(F.lit(1)).alias("keys"))


@F.pandas_udf(StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NFC-normalise, strip Unicode white space and lower-case (Arrow-batched)."""
    return s.map(lambda v: None if v is None else _PY_EDGE_SPACE.sub("", unicodedata.normalize("NFC", v)).lower())


def cosmetic_mismatches(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Text-field mismatches that vanish under NFC, Unicode trimming and lower-casing.

    Folding runs only on the mismatch rows, a small subset, after the single
    shuffle of the mismatch detector.
    """
    mm = detect.field_mismatches(a, b, spec).where(
        F.col("field").isin("name", "email", "city", "status")
        & F.col("value_in_a").isNotNull()
        & F.col("value_in_b").isNotNull()
    )
    return mm.where(fold_text("value_in_a") == fold_text("value_in_b")).select(
        "customer_id", "field", "value_in_a", "value_in_b"
    )
