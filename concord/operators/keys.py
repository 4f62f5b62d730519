"""Key-level building blocks: stacking the two systems and counting rows per key.

All of these are single aggregations with map-side partial aggregation, so a
key holding a large share of the rows (a placeholder key, say) collapses to
one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.rules import CUSTOMER, Spec, key_usable, row_valid

SIDE = "source_system"


def tag_sources(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack A and B (bag union, nothing dropped) with a leading source_system tag."""
    cols_a = [c for c in a.columns]
    tagged_a = a.select(F.lit("A").alias(SIDE), *cols_a)
    tagged_b = b.select(F.lit("B").alias(SIDE), *cols_a)
    return tagged_a.unionByName(tagged_b)


def key_counts(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """(source_system, key..., record_count) for every usable key present in a system."""
    tagged = tag_sources(a.select(*spec.keys), b.select(*spec.keys))
    return (
        tagged.where(key_usable(spec))
        .groupBy(SIDE, *spec.keys)
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def unique_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """(source_system, key...) for usable keys with exactly one row in that system."""
    return key_counts(a, b, spec).where(F.col("record_count") == 1).select(SIDE, *spec.keys)


def key_grid(
    a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, with_rows: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """One row per usable key present in A or B, with rows_in_a and rows_in_b.

    With `with_rows`, also carries `row_a` / `row_b`: a struct of the key's row
    on that side (surrogate id when present, `fields` or else all compared fields,
    and `valid`, the email and status rules). The struct is only meaningful where that side's
    count is 1, which is the only place it is read, so `first` is exact there.
    One shuffle on the key; no join, so a key repeated on both sides cannot
    multiply into m x n rows.
    """
    return key_grid_tagged(tag_sources(a, b), spec, with_rows, fields)


def key_grid_tagged(
    tagged: DataFrame, spec: Spec = CUSTOMER, with_rows: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """`key_grid` over rows already stacked with a source_system tag."""
    payload = (["id"] if "id" in tagged.columns else []) + list(spec.compare if fields is None else fields)
    is_a = F.col(SIDE) == "A"
    is_b = F.col(SIDE) == "B"
    aggs = [F.count_if(is_a).alias("rows_in_a"), F.count_if(is_b).alias("rows_in_b")]
    if with_rows:
        row = F.struct(*[F.col(c) for c in payload], row_valid(spec).alias("valid"))
        aggs += [
            F.first(F.when(is_a, row), ignorenulls=True).alias("row_a"),
            F.first(F.when(is_b, row), ignorenulls=True).alias("row_b"),
        ]
    return tagged.where(key_usable(spec)).groupBy(*spec.keys).agg(*aggs)


def comparable() -> Column:
    """Keys held exactly once on each side with both rows valid."""
    return (
        (F.col("rows_in_a") == 1)
        & (F.col("rows_in_b") == 1)
        & F.col("row_a.valid")
        & F.col("row_b.valid")
    )


def comparable_pairs(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """(key, a_id, b_id) for keys held exactly once and validly in both systems."""
    grid = key_grid(a, b, spec, with_rows=True, fields=())
    return grid.where(comparable()).select(
        *spec.keys, F.col("row_a.id").alias("a_id"), F.col("row_b.id").alias("b_id")
    )

