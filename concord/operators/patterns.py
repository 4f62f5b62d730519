"""Groups of customers whose fields disagree unusually often, to trace mismatches to their cause."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.rules import CUSTOMER, Spec, as_text
from concord.operators.keys import SIDE, comparable, key_grid

TRAITS = ("city", "email_domain", "status", "updated_month")
GROUP = (SIDE, "traits", "trait_values")


def _traits(row: Column) -> dict[str, Column]:
    return {
        "city": row["city"],
        "email_domain": F.lower(F.substring_index(row["email"], "@", -1)),
        "status": row["status"],
        "updated_month": F.substring(as_text(row["updated_at"]), 1, 7),
    }


def _subsets(size: int) -> list[tuple[int, ...]]:
    return [s for n in range(size + 1) for s in combinations(range(size), n)]


def _sides(pairs: DataFrame, spec: Spec) -> DataFrame:
    """One row per customer and system: its trait values there, and the fields that differ between the systems."""
    differing = F.array_compact(F.array(*[F.when(~F.col(f"row_a.{f}").eqNullSafe(F.col(f"row_b.{f}")), F.lit(f)) for f in spec.compare]))
    side = lambda name, row: F.struct(F.lit(name).alias(SIDE), F.array(*[_traits(F.col(row))[t] for t in TRAITS]).alias("own"))
    return pairs.select(differing.alias("fields"), F.inline(F.array(side("A", "row_a"), side("B", "row_b"))))


def _in_groups(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each group that a row belongs to: every choice of its traits, with their values. No traits: all customers."""
    own = F.col("own")
    groups = [F.struct(F.array(*[F.lit(TRAITS[k]) for k in s]).cast("array<string>").alias("traits"), F.array(*[own[k] for k in s]).cast("array<string>").alias("trait_values")) for s in _subsets(len(TRAITS))]
    return rows.select(SIDE, *keep, F.inline(F.array(*groups)))


def _wider_groups(traits: Column, values: Column) -> Column:
    """The groups left by dropping one or more traits, for each number of traits that a group can have."""

    def part(chosen: tuple[int, ...]) -> Column:
        pick = lambda a: F.array(*[F.get(a, F.lit(k)) for k in chosen]).cast("array<string>")
        return F.struct(pick(traits).alias("traits"), pick(values).alias("trait_values"))

    sizes = range(1, len(TRAITS) + 1)
    return F.coalesce(*[F.when(F.size(traits) == n, F.array(*[part(s) for s in _subsets(n) if len(s) < n])) for n in sizes])


def mismatch_patterns(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, least: int = 10, times: float = 3.0) -> DataFrame:
    """Groups with at least `least` mismatching customers in a field, at `times` the rate of every wider group or more.

    A group is one or more traits with a value each; dropping traits gives wider
    groups, in the end all customers. One row per system, group and field:
    source_system, field, traits, trait_values, customers, mismatches, lift (the
    group's rate over that of all customers). Null is a value like others.

    Mismatches are few, so they are grouped first. Only groups with enough of them
    are then counted over all customers; groups wider than such a one have enough too.
    Customers with the same traits are counted together before they are dealt to their groups.
    """
    sides = _sides(key_grid(a, b, spec, with_rows=True).where(comparable()), spec)
    wrong = sides.where(F.size("fields") > 0).select(SIDE, "own", F.explode("fields").alias("field"))
    wrong = wrong.groupBy(SIDE, "own", "field").agg(F.count(F.lit(1)).alias("n"))
    often = _in_groups(wrong, "field", "n").groupBy(*GROUP, "field").agg(F.sum("n").alias("mismatches")).where(F.col("mismatches") >= least)
    alike = sides.groupBy(SIDE, "own").agg(F.count(F.lit(1)).alias("n"))
    sizes = _in_groups(alike, "n").groupBy(*GROUP).agg(F.sum("n").alias("customers"))
    customers = sizes.join(often.select(*GROUP).distinct(), list(GROUP), "left_semi")
    rates = often.join(customers, list(GROUP)).withColumn("rate", F.col("mismatches") / F.col("customers"))

    wider = rates.where(F.size("traits") > 0).withColumn("w", F.explode(_wider_groups(F.col("traits"), F.col("trait_values"))))
    other = rates.select(SIDE, "field", F.struct("traits", "trait_values").alias("w"), F.col("rate").alias("wider_rate"), F.size("traits").alias("kept"))
    compared = wider.join(other, [SIDE, "field", "w"]).groupBy(*GROUP, "field", "customers", "mismatches", "rate").agg(
        F.max("wider_rate").alias("highest"), F.max(F.when(F.col("kept") == 0, F.col("wider_rate"))).alias("overall")
    )
    found = compared.where(F.col("rate") >= times * F.col("highest"))
    return found.select(SIDE, "field", "traits", "trait_values", "customers", "mismatches", (F.col("rate") / F.col("overall")).alias("lift"))
