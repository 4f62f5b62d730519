"""The reconciliation detectors and the fused full run.

Each detector takes the two systems as DataFrames and returns findings lazily.
`reconcile` produces all five issue types in the issue-log shape with one
shuffle: invalid rows need none, and every other outcome of a key depends only
on that key's row counts and rows on each side (see `keys.key_grid`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.rules import (
    CUSTOMER,
    DUPLICATE,
    FIELD_MISMATCH,
    INVALID_RECORD,
    MISSING_IN_A,
    MISSING_IN_B,
    Spec,
    as_text,
    first_failure,
)
from concord.operators.keys import SIDE, comparable, key_counts, key_grid, key_grid_tagged, tag_sources

ISSUE_COLUMNS = (
    "issue_type",
    "customer_id",
    "source_system",
    "field",
    "value_in_a",
    "value_in_b",
    "details",
)
ISSUE_DDL = (
    "issue_type STRING, customer_id STRING, source_system STRING, field STRING, "
    "value_in_a STRING, value_in_b STRING, details STRING"
)


def _issue(
    issue_type: str | Column,
    key: Column,
    side: Column | None = None,
    field: Column | None = None,
    value_in_a: Column | None = None,
    value_in_b: Column | None = None,
    details: Column | None = None,
) -> Column:
    def s(c):
        if c is None:
            return F.lit(None).cast("string")
        return F.lit(c) if isinstance(c, str) else c.cast("string")

    return F.struct(
        s(issue_type).alias("issue_type"),
        s(key).alias("customer_id"),
        s(side).alias("source_system"),
        s(field).alias("field"),
        s(value_in_a).alias("value_in_a"),
        s(value_in_b).alias("value_in_b"),
        s(details).alias("details"),
    )


def duplicates(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, ordered: bool = False) -> DataFrame:
    """DUPLICATE: one row per system and usable key with more than one row there."""
    out = (
        key_counts(a, b, spec)
        .where(F.col("record_count") > 1)
        .select(F.lit(DUPLICATE).alias("issue_type"), SIDE, *spec.keys, "record_count")
    )
    return out.orderBy(*spec.keys, SIDE) if ordered else out


def missing(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, ordered: bool = False) -> DataFrame:
    """MISSING_IN_B / MISSING_IN_A: keys held once on one side and in no row of the other.

    Any row of the other side counts as present, duplicated or invalid; a key
    repeated on its own side is never missing. One aggregation on the key
    replaces the anti-join, so hot keys never skew a join partition.
    """
    grid = key_grid(a, b, spec)
    a_n, b_n = F.col("rows_in_a"), F.col("rows_in_b")
    issue = F.when((a_n == 1) & (b_n == 0), F.lit(MISSING_IN_B)).when(
        (b_n == 1) & (a_n == 0), F.lit(MISSING_IN_A)
    )
    out = grid.select(issue.alias("issue_type"), *spec.keys).where(F.col("issue_type").isNotNull())
    return out.orderBy(*spec.keys) if ordered else out


def _mismatch_structs(spec: Spec, row_a: Column | None = None, row_b: Column | None = None) -> list[Column]:
    key = F.col(spec.key)
    row_a, row_b = F.col("row_a") if row_a is None else row_a, F.col("row_b") if row_b is None else row_b
    return [
        F.when(
            ~row_a[f].eqNullSafe(row_b[f]),
            _issue(
                FIELD_MISMATCH,
                key,
                field=F.lit(f),
                value_in_a=as_text(row_a[f]),
                value_in_b=as_text(row_b[f]),
            ),
        )
        for f in spec.compare
    ]


def field_mismatches(
    a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, ordered: bool = False
) -> DataFrame:
    """FIELD_MISMATCH: one row per differing field of keys held once and validly on both sides.

    Null-safe: null equals null and differs from any value including ''.
    Values are compared typed and rendered as text afterwards.
    """
    grid = key_grid(a, b, spec, with_rows=True).where(comparable())
    found = grid.select(F.inline(F.filter(F.array(*_mismatch_structs(spec)), lambda x: x.isNotNull())))
    out = found.select("issue_type", F.col("customer_id"), "field", "value_in_a", "value_in_b")
    return out.orderBy("customer_id", "field") if ordered else out


def invalid_records(
    a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, ordered: bool = False
) -> DataFrame:
    """INVALID_RECORD: every failing row of either system with its first failed rule.

    Row-wise only: no shuffle unless ordering is requested. Identical rows give
    identical findings; nothing is merged.
    """
    out = _invalid_tagged(tag_sources(a, b), spec)
    return out.orderBy(SIDE, F.asc_nulls_last(spec.key)) if ordered else out


def _invalid_tagged(tagged: DataFrame, spec: Spec) -> DataFrame:
    return (
        tagged.select(SIDE, spec.key, first_failure(spec).alias("v"))
        .where(F.col("v").isNotNull())
        .select(
            F.lit(INVALID_RECORD).alias("issue_type"),
            SIDE,
            spec.key,
            F.col("v.field").alias("field"),
            F.col("v.reason").alias("reason"),
        )
    )


def _invalid_issues(tagged: DataFrame, spec: Spec) -> DataFrame:
    return _invalid_tagged(tagged, spec).select(
        "issue_type",
        F.col(spec.key).alias("customer_id"),
        SIDE,
        "field",
        F.lit(None).cast("string").alias("value_in_a"),
        F.lit(None).cast("string").alias("value_in_b"),
        F.col("reason").alias("details"),
    )


def key_issues(spec: Spec, a_n: Column, b_n: Column, row_a: Column, row_b: Column) -> Column:
    """The findings of one key as an array of issue-log rows, from its row counts and (where a count is 1) its rows."""
    key = F.col(spec.key)

    def dup(side: str, n: Column) -> Column:
        details = F.concat(F.lit("record_count="), n.cast("string"))
        return F.when(n > 1, _issue(DUPLICATE, key, side=F.lit(side), details=details))

    findings = [
        dup("A", a_n),
        dup("B", b_n),
        F.when((a_n == 1) & (b_n == 0), _issue(MISSING_IN_B, key)),
        F.when((b_n == 1) & (a_n == 0), _issue(MISSING_IN_A, key)),
    ]
    both_valid = (a_n == 1) & (b_n == 1) & row_a["valid"] & row_b["valid"]
    mismatches = [F.when(both_valid, m) for m in _mismatch_structs(spec, row_a, row_b)]
    return F.filter(F.array(*findings, *mismatches), lambda x: x.isNotNull())


def invalid_issue(key: Column, side: str | Column, field: Column, reason: Column) -> Column:
    """An INVALID_RECORD finding as an issue-log row."""
    return _issue(INVALID_RECORD, key, side=side, field=field, details=reason)


def key_findings(tagged: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """DUPLICATE, MISSING_IN_A/B and FIELD_MISMATCH findings in issue-log shape, one shuffle."""
    grid = key_grid_tagged(tagged, spec, with_rows=True)
    return grid.select(F.inline(key_issues(spec, *[F.col(c) for c in ("rows_in_a", "rows_in_b", "row_a", "row_b")])))


def reconcile(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, ordered: bool = False) -> DataFrame:
    """All five issue types as one bag in the issue-log shape (ids excluded).

    Identical findings are kept as repeats. Swapping A and B swaps 'A'/'B',
    MISSING_IN_A/MISSING_IN_B and the two value columns.
    """
    out = reconcile_tagged(tag_sources(a, b), spec)
    return out.orderBy("issue_type", F.asc_nulls_last("customer_id"), "source_system", "field") if ordered else out


def reconcile_tagged(tagged: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """`reconcile` over rows already stacked with a source_system tag (A and B in one frame)."""
    return key_findings(tagged, spec).unionByName(_invalid_issues(tagged, spec))


def reconcile_keyed(a: DataFrame, b: DataFrame, spec: Spec) -> DataFrame:
    """The five-issue run for any key, single or composite: the key columns, then the issue columns.

    Same fused plan as `reconcile` (one shuffle on the key). Rows failing a
    rule of `spec` are INVALID_RECORD findings; a key is usable when every
    part is non-null and every string part is non-blank.
    """
    tagged = tag_sources(a, b)
    grid = key_grid_tagged(tagged, spec, with_rows=True)
    a_n, b_n = F.col("rows_in_a"), F.col("rows_in_b")
    null = F.lit(None).cast("string")

    def issue(issue_type: str, side=None, field=None, va=None, vb=None, details=None) -> Column:
        def s(c):
            return null if c is None else (F.lit(c) if isinstance(c, str) else c.cast("string"))

        return F.struct(
            F.lit(issue_type).alias("issue_type"),
            s(side).alias("source_system"),
            s(field).alias("field"),
            s(va).alias("value_in_a"),
            s(vb).alias("value_in_b"),
            s(details).alias("details"),
        )

    def dup(side: str, n: Column) -> Column:
        return F.when(n > 1, issue(DUPLICATE, side=side, details=F.concat(F.lit("record_count="), n.cast("string"))))

    both_valid = comparable()
    mismatches = [
        F.when(
            both_valid & ~F.col(f"row_a.{f}").eqNullSafe(F.col(f"row_b.{f}")),
            issue(FIELD_MISMATCH, field=f, va=as_text(F.col(f"row_a.{f}")), vb=as_text(F.col(f"row_b.{f}"))),
        )
        for f in spec.compare
    ]
    findings = [
        dup("A", a_n),
        dup("B", b_n),
        F.when((a_n == 1) & (b_n == 0), issue(MISSING_IN_B)),
        F.when((b_n == 1) & (a_n == 0), issue(MISSING_IN_A)),
        *mismatches,
    ]
    keyed = grid.select(*spec.keys, F.inline(F.filter(F.array(*findings), lambda x: x.isNotNull())))
    invalid = (
        tagged.select(*spec.keys, SIDE, first_failure(spec).alias("v"))
        .where(F.col("v").isNotNull())
        .select(
            *spec.keys,
            F.lit(INVALID_RECORD).alias("issue_type"),
            SIDE,
            F.col("v.field").alias("field"),
            null.alias("value_in_a"),
            null.alias("value_in_b"),
            F.col("v.reason").alias("details"),
        )
    )
    return keyed.unionByName(invalid)


def reconcile_by_detectors(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """The same bag as `reconcile`, built as a union of the four separate detectors."""
    dup = duplicates(a, b, spec).select(
        "issue_type",
        F.col(spec.key).alias("customer_id"),
        SIDE,
        F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value_in_a"),
        F.lit(None).cast("string").alias("value_in_b"),
        F.concat(F.lit("record_count="), F.col("record_count").cast("string")).alias("details"),
    )
    miss = missing(a, b, spec).select(
        "issue_type",
        F.col(spec.key).alias("customer_id"),
        F.lit(None).cast("string").alias(SIDE),
        F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value_in_a"),
        F.lit(None).cast("string").alias("value_in_b"),
        F.lit(None).cast("string").alias("details"),
    )
    mm = field_mismatches(a, b, spec).select(
        "issue_type",
        "customer_id",
        F.lit(None).cast("string").alias(SIDE),
        "field",
        "value_in_a",
        "value_in_b",
        F.lit(None).cast("string").alias("details"),
    )
    return dup.unionByName(miss).unionByName(mm).unionByName(_invalid_issues(tag_sources(a, b), spec))


def table_diff(a: DataFrame, b: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows whose copy counts differ between A and B (ids ignored, nulls equal).

    One aggregation over the stacked tables; grouping treats nulls as equal.
    """
    cols = columns or [c for c in a.columns if c != "id"]
    tagged = tag_sources(a.select(*cols), b.select(*cols))
    return (
        tagged.groupBy(*cols)
        .agg(
            F.count_if(F.col(SIDE) == "A").alias("count_in_a"),
            F.count_if(F.col(SIDE) == "B").alias("count_in_b"),
        )
        .where(F.col("count_in_a") != F.col("count_in_b"))
    )


def tables_identical(a: DataFrame, b: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row, `identical`: true when A and B are equal as bags over the given columns."""
    diff = table_diff(a, b, columns)
    return diff.agg((F.count(F.lit(1)) == 0).alias("identical"))
