"""Plant known faults into a clean baseline to prove that reconciliation catches them.

A fault plan is a DataFrame with one row per fault (issue_type, customer_id,
source_system, field, value_in_a, value_in_b, record_count, reason, value).
Every step is a join or aggregation on customer_id, so a plan and baseline of
any size are planted in parallel. A plan row is applied only if its key
occurs in no other plan row and exactly in the baseline (one fault per key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.rules import (
    CUSTOMER_COLUMNS,
    DUPLICATE,
    FIELD_MISMATCH,
    INVALID_RECORD,
    KEY,
    MISSING_IN_A,
    MISSING_IN_B,
)
from concord.operators.detect import ISSUE_COLUMNS, reconcile
from concord.operators.keys import SIDE

PLAN_COLUMNS = (
    "issue_type",
    "customer_id",
    "source_system",
    "field",
    "value_in_a",
    "value_in_b",
    "record_count",
    "reason",
    "value",
)

ROW_TYPE = (
    "struct<customer_id:string,name:string,email:string,city:string,status:string,updated_at:timestamp_ntz>"
)


def require_keys(base: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan rows whose target key the baseline does not hold (exact comparison)."""
    return plan.join(base.select(KEY), KEY, "left_anti").select("fault_id", KEY)


def plan_conflicts(plan: DataFrame) -> DataFrame:
    """Keys targeted by more than one plan row, with their sorted fault ids."""
    return (
        plan.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("faults"), F.array_sort(F.collect_list("fault_id")).alias("fault_ids"))
        .where(F.col("faults") > 1)
    )


def _plan_key_status(base: DataFrame, plan: DataFrame) -> DataFrame:
    """Per planned key: how many plan rows target it and how many baseline rows hold it (one aggregation)."""
    b = base.select(KEY, F.lit(0).alias("p"), F.lit(1).alias("b"))
    p = plan.select(KEY, F.lit(1).alias("p"), F.lit(0).alias("b"))
    return (
        b.unionByName(p)
        .groupBy(KEY)
        .agg(F.sum("p").alias("plan_rows"), F.sum("b").alias("base_rows"))
        .where(F.col("plan_rows") > 0)
    )


def split_plan(base: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applied, rejected): rejected rows carry a `reason` (absent_target, repeated_target)."""
    status = _plan_key_status(base, plan)
    checked = plan.join(status, KEY, "left").withColumn(
        "reject_reason",
        F.when(F.col("base_rows") != 1, "absent_target").when(F.col("plan_rows") > 1, "repeated_target"),
    )
    applied = checked.where(F.col("reject_reason").isNull()).drop("plan_rows", "base_rows", "reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull()).drop("plan_rows", "base_rows")
    return applied, rejected


def fault_manifest(base: DataFrame, plan: DataFrame) -> DataFrame:
    """The applied plan rows, unchanged, one per planted fault."""
    applied, _ = split_plan(base, plan)
    return applied.select(*PLAN_COLUMNS)


def drop_keys(system: DataFrame, plan: DataFrame, issue_type: str = MISSING_IN_A) -> DataFrame:
    """Every row of `system` except those whose key the plan marks with `issue_type`."""
    drop = plan.where(F.col("issue_type") == issue_type).select(KEY)
    return system.join(drop, KEY, "left_anti").select(*system.columns)


def duplicate_rows(base: DataFrame, plan: DataFrame, side: str = "A") -> DataFrame:
    """Baseline plus record_count - 1 exact copies per DUPLICATE plan row of `side` (amounts add up)."""
    extra = (
        plan.where((F.col("issue_type") == DUPLICATE) & (F.col(SIDE) == side))
        .groupBy(KEY)
        .agg(F.sum(F.col("record_count") - 1).alias("extra"))
    )
    copies = (
        base.join(extra, KEY)
        .select(*base.columns, F.explode(F.array_repeat(F.lit(1), F.greatest(F.col("extra"), F.lit(0)).cast("int"))))
        .drop("col")
    )
    return base.unionByName(copies)


def _typed(name: str, text: Column) -> Column:
    return text.try_cast("timestamp_ntz") if name == "updated_at" else text


def set_field(base: DataFrame, plan: DataFrame, side: str = "A", issue_type: str = INVALID_RECORD) -> DataFrame:
    """Overwrite the planned field of matching baseline rows with the planted value (null included).

    Several patches of one key and field: the largest fault_id wins.
    """
    patches = plan.where((F.col("issue_type") == issue_type) & (F.col(SIDE) == side))
    per_key = patches.groupBy(KEY).agg(
        *[
            F.max_by(F.struct(F.lit(True).alias("hit"), F.col("value").alias("v")), F.when(F.col("field") == c, F.col("fault_id"))).alias(f"p_{c}")
            for c in CUSTOMER_COLUMNS
        ]
    )
    joined = base.join(per_key, KEY, "left")
    return joined.select(
        *[
            F.when(F.col(f"p_{c}.hit"), _typed(c, F.col(f"p_{c}.v"))).otherwise(F.col(c)).alias(c)
            for c in CUSTOMER_COLUMNS
        ]
    )


def _patched(values: dict[str, Column], field: Column, value: Column) -> Column:
    return F.struct(
        *[F.when(field == c, _typed(c, value)).otherwise(values[c]).alias(c) for c in CUSTOMER_COLUMNS]
    )


def _side_rows(side: str) -> Column:
    """Array of the rows one baseline row becomes on `side`, given its applied fault (if any)."""
    values = {c: F.col(c) for c in CUSTOMER_COLUMNS}
    clean = F.struct(*[values[c].alias(c) for c in CUSTOMER_COLUMNS])
    t, s = F.col("f_issue_type"), F.col("f_source_system")
    missing_here = MISSING_IN_A if side == "A" else MISSING_IN_B
    mismatch_value = F.col("f_value_in_a") if side == "A" else F.col("f_value_in_b")
    return (
        F.when(t == missing_here, F.array().cast(f"array<{ROW_TYPE}>"))
        .when((t == DUPLICATE) & (s == side), F.array_repeat(clean, F.coalesce(F.col("f_record_count"), F.lit(1)).cast("int")))
        .when(t == FIELD_MISMATCH, F.array(_patched(values, F.col("f_field"), mismatch_value)))
        .when((t == INVALID_RECORD) & (s == side), F.array(_patched(values, F.col("f_field"), F.col("f_value"))))
        .otherwise(F.array(clean))
    )


def plant(base: DataFrame, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fork the baseline into A and B and plant the applied faults (one per key)."""
    faults = applied.select(KEY, *[F.col(c).alias(f"f_{c}") for c in PLAN_COLUMNS if c != KEY])
    joined = base.select(*CUSTOMER_COLUMNS).join(faults, KEY, "left")
    a = joined.select(F.inline(_side_rows("A")))
    b = joined.select(F.inline(_side_rows("B")))
    return a, b


def inject_faults(base: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(A, B, manifest, rejected) for a baseline and a fault plan."""
    applied, rejected = split_plan(base, plan)
    a, b = plant(base, applied)
    return a, b, applied.select(*PLAN_COLUMNS), rejected


def planted_systems(base: DataFrame, plan: DataFrame) -> DataFrame:
    """The planted A and B rows stacked with a source_system tag."""
    a, b, _, _ = inject_faults(base, plan)
    return a.select(F.lit("A").alias(SIDE), "*").unionByName(b.select(F.lit("B").alias(SIDE), "*"))


def expected_findings(manifest: DataFrame) -> DataFrame:
    """The finding each applied fault should cause, in issue-log shape."""
    t = F.col("issue_type")
    null = F.lit(None).cast("string")

    def rendered(c: str) -> Column:
        as_time = F.col(c).try_cast("timestamp_ntz").cast("string")
        return F.when(F.col("field") == "updated_at", as_time).otherwise(F.col(c))

    return manifest.select(
        t.alias("issue_type"),
        F.col(KEY).alias("customer_id"),
        F.when(t.isin(DUPLICATE, INVALID_RECORD), F.col(SIDE)).otherwise(null).alias("source_system"),
        F.when(t.isin(FIELD_MISMATCH, INVALID_RECORD), F.col("field")).otherwise(null).alias("field"),
        F.when(t == FIELD_MISMATCH, rendered("value_in_a")).otherwise(null).alias("value_in_a"),
        F.when(t == FIELD_MISMATCH, rendered("value_in_b")).otherwise(null).alias("value_in_b"),
        F.when(t == DUPLICATE, F.concat(F.lit("record_count="), F.col("record_count").cast("string")))
        .when(t == INVALID_RECORD, F.col("reason"))
        .otherwise(null)
        .alias("details"),
    )


def compare_findings(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Bag difference of expected and found findings: one row per unmatched copy, outcome missed/unexpected."""
    e = expected.select(*ISSUE_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("f"))
    f = found.select(*ISSUE_COLUMNS, F.lit(0).alias("e"), F.lit(1).alias("f"))
    counts = e.unionByName(f).groupBy(*ISSUE_COLUMNS).agg(F.sum("e").alias("e"), F.sum("f").alias("f"))
    diff = F.col("e") - F.col("f")
    outcome = F.when(diff > 0, "missed").otherwise("unexpected")
    return (
        counts.where(diff != 0)
        .select(outcome.alias("outcome"), *ISSUE_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.abs(diff).cast("int"))))
        .drop("col")
    )


def verify_fault_detection(base: DataFrame, plan: DataFrame) -> DataFrame:
    """Plant the plan, reconcile, and report every missed fault and every unplanned finding."""
    a, b, manifest, _ = inject_faults(base, plan)
    return compare_findings(expected_findings(manifest), reconcile(a, b))
