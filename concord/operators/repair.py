"""Bringing systems that drifted apart back together: repairs, and who changed what since a common start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.rules import CUSTOMER, Spec, as_text, key_usable, row_valid
from concord.operators import detect
from concord.operators.keys import SIDE, tag_sources
from concord.operators.profile import near_miss_form


def _versions(a: DataFrame, b: DataFrame, spec: Spec) -> DataFrame:
    """One row per usable key: for each system its rows and the smallest and largest version, and whether all rows are valid.

    Rows of a key are copies of each other when its smallest and largest version agree.
    """
    version = F.struct(*spec.compare)
    aggregates = [F.bool_and(row_valid(spec)).alias("valid")]
    for side in ("A", "B"):
        mine = F.col(SIDE) == side
        of_side = F.when(mine, version)
        aggregates += [
            F.count_if(mine).alias(f"rows_{side.lower()}"),
            F.min(of_side).alias(side.lower()),
            F.max(of_side).alias(f"last_{side.lower()}"),
        ]
    return tag_sources(a, b).where(key_usable(spec)).groupBy(spec.key).agg(*aggregates)


def _has_near_miss(spec: Spec) -> Column:
    """Whether a key is held once by one system only, while the other one holds another key of the same normal form so."""
    alone = F.col("rows_a") + F.col("rows_b") == 1
    alike = Window.partitionBy(alone, F.when(alone, near_miss_form(spec.key)).otherwise(F.col(spec.key)))
    return alone & (F.max("rows_a").over(alike) == 1) & (F.max("rows_b").over(alike) == 1)


def decided_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """Keys whose right version the data tell: the key, target (its values), rows_a, rows_b, a, b.

    All rows of such a key are valid, each system holds one version of it at most,
    and no other key looks like it on the opposite side. The target is the only
    version, or of two different ones the one updated later.
    """
    versions = _versions(a, b, spec)
    one_each = F.col("a").eqNullSafe(F.col("last_a")) & F.col("b").eqNullSafe(F.col("last_b"))
    ta, tb = F.col("a")["updated_at"], F.col("b")["updated_at"]
    target = (
        F.when(F.col("b").isNull() | F.col("a").eqNullSafe(F.col("b")), F.col("a"))
        .when(F.col("a").isNull(), F.col("b"))
        .when(ta > tb, F.col("a"))
        .when(tb > ta, F.col("b"))
    )
    kept = F.col("valid") & one_each & ~F.col("near") & F.col("target").isNotNull()
    judged = versions.select("*", _has_near_miss(spec).alias("near"), target.alias("target"))
    return judged.where(kept).select(spec.key, "target", "rows_a", "rows_b", "a", "b")


def repair_changes(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """The changes that make both systems hold exactly one row for each decided key, equal to its target.

    One UPSERT per system and key that needs it: system, op, the key and its
    values. Applied, they leave no finding for these keys, and repairing again gives none.
    """

    def needed(side: str) -> Column:
        right = (F.col(f"rows_{side.lower()}") == 1) & F.col(side.lower()).eqNullSafe(F.col("target"))
        return F.when(~right, F.lit(side))

    wrong = F.explode(F.array_compact(F.array(needed("A"), needed("B"))))
    return decided_keys(a, b, spec).select(wrong.alias("system"), F.lit("UPSERT").alias("op"), spec.key, "target.*")


def open_findings(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """The findings that repairs can't resolve, for stewards: those of all keys that aren't decided."""
    return detect.reconcile(a, b, spec).join(decided_keys(a, b, spec).select(spec.key), spec.key, "left_anti").select(*detect.ISSUE_COLUMNS)


def three_way_diff(base: DataFrame, a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """What each system changed since both started from `base`: the key, field, base_value, value_in_a, value_in_b, outcome.

    Covers usable keys held once in the baseline and at most once in each system.
    outcome is 'A' or 'B' for the only system that changed the field, 'same' if both
    changed it alike, else 'conflict'. A key that a system lacks has one row without
    a field: 'same' if both lack it, 'conflict' if the other one changed it, else
    the system lacking it. All three tables meet in one aggregation on the key.
    """
    cols = [spec.key, *spec.compare]
    tagged = tag_sources(a.select(*cols), b.select(*cols)).unionByName(base.select(F.lit("base").alias(SIDE), *cols))
    row, aggregates = F.struct(*spec.compare), []
    for side in ("base", "A", "B"):
        mine = F.col(SIDE) == side
        aggregates += [F.count_if(mine).alias(f"n_{side.lower()}"), F.first(F.when(mine, row), ignorenulls=True).alias(side.lower())]
    keys = tagged.where(key_usable(spec)).groupBy(spec.key).agg(*aggregates).where("n_base = 1 and n_a <= 1 and n_b <= 1")

    old, new_a, new_b = F.col("base"), F.col("a"), F.col("b")
    kind = "struct<field:string,base_value:string,value_in_a:string,value_in_b:string,outcome:string>"

    def of_field(f: str) -> Column:
        in_a, in_b = ~new_a[f].eqNullSafe(old[f]), ~new_b[f].eqNullSafe(old[f])
        outcome = F.when(~in_b, "A").when(~in_a, "B").when(new_a[f].eqNullSafe(new_b[f]), "same").otherwise("conflict")
        return F.when(in_a | in_b, F.struct(F.lit(f), as_text(old[f]), as_text(new_a[f]), as_text(new_b[f]), outcome).cast(kind))

    lost = (
        F.when(new_a.isNull() & new_b.isNull(), "same")
        .when(~F.coalesce(new_a, new_b).eqNullSafe(old), "conflict")
        .otherwise(F.when(new_a.isNull(), "A").otherwise("B"))
    )
    none = F.lit(None).cast("string")
    gone = F.array(F.struct(none, none, none, none, lost).cast(kind))
    changed = F.when(new_a.isNull() | new_b.isNull(), gone).otherwise(F.array_compact(F.array(*[of_field(f) for f in spec.compare])))
    return keys.select(spec.key, F.inline(changed))
