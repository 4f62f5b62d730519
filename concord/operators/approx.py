"""Approximate answers for very large tables, each with a stated error bound.

* distinct keys: HLL sketches (relative standard error about 0.4%).
* heavy keys: frequent-item sketches of bounded size, so one scan and a small
  shuffle find every key above a share of the rows.
* lag quantiles: a logarithmic histogram (1% relative error) aggregated in
  Spark; the histogram has a bounded number of buckets per system.
* missing keys: row counts per 64-bit fingerprint of the key, which never
  give a false finding.
* sampled mismatch rates: a key-hash sample taken on both sides before the
  shuffle, so sampled keys pair up and the shuffle shrinks with the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.rules import CUSTOMER, MISSING_IN_A, MISSING_IN_B, Spec, key_usable
from concord.functions.timing import micros_between
from concord.operators.changes import dedup_changes
from concord.operators.keys import SIDE, comparable, key_grid, tag_sources


def approx_distinct_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, lg_k: int = 16, groups: int = 256) -> DataFrame:
    """Estimated distinct usable keys in A, in B and in either, from one scan.

    HLL sketches with 2^lg_k buckets: relative standard error about 0.4% at
    the default, near-exact for small key counts. Each map task sends one pair
    of sketches, and these merge in two levels: first in `groups` tasks, then
    in one that reads a pair from each group, however many map tasks there are.
    """
    tagged = tag_sources(a.select(spec.key), b.select(spec.key)).where(key_usable(spec))
    k, side = F.col(spec.key), F.col(SIDE)
    merged = tagged.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part")).agg(
        F.hll_sketch_agg(F.when(side == "A", k), lg_k).alias("a"),
        F.hll_sketch_agg(F.when(side == "B", k), lg_k).alias("b"),
    )
    # An empty sketch stands in when no row is usable.
    empty = F.lit(None).cast("string")
    blank = a.sparkSession.range(1).agg(F.hll_sketch_agg(empty, lg_k).alias("a"), F.hll_sketch_agg(empty, lg_k).alias("b"))
    sketches = merged.select("a", "b").unionByName(blank).agg(F.hll_union_agg("a").alias("a"), F.hll_union_agg("b").alias("b"))
    est = sketches.select(
        F.hll_sketch_estimate("a").alias("A"),
        F.hll_sketch_estimate("b").alias("B"),
        F.hll_sketch_estimate(F.hll_union("a", "b")).alias("either"),
    )
    rows = F.array(
        *[F.struct(F.lit(s).alias("scope"), F.col(s).cast("double").alias("distinct_keys_estimate")) for s in ("A", "B", "either")]
    )
    return est.select(F.inline(rows))


def approx_heavy_keys(
    a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, report_share: float = 0.0095, counters: int = 65536, groups: int = 256
) -> DataFrame:
    """Usable keys holding more than about `report_share` of their system's rows, with estimated counts.

    One scan fills frequent-item sketches of at most `counters` keys each, so
    memory and shuffle don't grow with the number of keys. They merge in two
    levels, like those of `approx_distinct_keys`. An estimate is off by at most
    3.5/`counters` of the system's rows. With the defaults every key above 1% is
    reported, none below 0.9%, and estimates are within 0.6% of the true count.
    """
    tagged = tag_sources(a.select(spec.key), b.select(spec.key))
    part = F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part")
    usable = tagged.where(key_usable(spec)).groupBy(SIDE, part)
    sketches = usable.agg(F.call_function("approx_top_k_accumulate", F.col(spec.key), F.lit(counters)).alias("sketch"))
    merged = sketches.groupBy(SIDE).agg(F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(counters)).alias("sketch"))
    most = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(int(1 / report_share) + 1))
    # Shares are of all rows, those with unusable keys too. Two rows, one per system: bounded and safe to broadcast.
    totals = tagged.groupBy(SIDE).agg(F.count("*").alias("total"))
    return (
        merged.select(SIDE, F.inline(most))
        .join(F.broadcast(totals), SIDE)
        .where(F.col("count") > F.col("total") * report_share)
        .select(SIDE, F.col("item").alias("customer_id"), F.col("count").cast("double").alias("estimated_rows"))
    )


def _log_bucket(x: Column, gamma: float) -> Column:
    """Signed logarithmic bucket of x: 0 for 0, +/-(1 + ceil(log_gamma |x| + offset)) otherwise."""
    mag = F.ceil(F.log(gamma, F.abs(x))).cast("bigint")
    return F.when(x == 0, F.lit(0).cast("bigint")).when(x > 0, mag + 100_000).otherwise(-(mag + 100_000))


def _bucket_value(bucket: Column, gamma: float) -> Column:
    mag = (F.abs(bucket) - 100_000).cast("double")
    rep = F.lit(2.0) * F.pow(F.lit(gamma), mag) / F.lit(gamma + 1.0)
    return F.when(bucket == 0, F.lit(0.0)).when(bucket > 0, rep).otherwise(-rep)


def approx_lag_quantiles(updates: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """p50, p90 and p99 of ingestion lag (seconds) per system, each within `relative_error`.

    The q-quantile is the smallest lag with at least a share q of changes at
    or below it: the value of rank ceil(q * n), found from cumulative bucket
    counts in integer arithmetic.
    """
    gamma = (1 + relative_error) / (1 - relative_error)
    lag = micros_between("event_time", "ingested_at") / F.lit(1_000_000.0)
    changes = dedup_changes(updates.select("change_id", "system", "event_time", "ingested_at"))
    hist = changes.select("system", _log_bucket(lag, gamma).alias("bucket")).groupBy("system", "bucket").count()
    # At most a few thousand buckets per system: the per-system window is bounded.
    w = Window.partitionBy("system").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("system")
    cum = hist.select(
        "system", "bucket", F.sum("count").over(w).alias("cum"), F.sum("count").over(total).alias("n")
    )
    ranks = {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}
    aggs = []
    for name, (num, den) in ranks.items():
        rank = F.floor((F.col("n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("bucket"))).alias(name))
    picked = cum.groupBy("system").agg(*aggs)
    return picked.select("system", *[_bucket_value(F.col(n), gamma).alias(n) for n in ranks])


def approx_missing_keys(a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER) -> DataFrame:
    """MISSING_IN_B / MISSING_IN_A from 64-bit fingerprints of the keys, the same way at any size.

    Rows are counted per fingerprint, so that shuffle carries three numbers per
    key, however long keys are; only fingerprints seen once fetch their key. A
    fingerprint seen once proves that its key is held once and nowhere else, so
    there are no false findings. A finding is hidden only if another key has the
    same fingerprint: with n keys the chance is n / 2^64, about one in ten
    million for a trillion keys.
    """
    tagged = tag_sources(a.select(spec.key), b.select(spec.key)).where(key_usable(spec)).withColumn("print", F.xxhash64(spec.key))
    counts = tagged.groupBy("print").agg(F.count_if(F.col(SIDE) == "A").alias("in_a"), F.count("*").alias("rows"))
    issue = F.when(F.col("in_a") == 1, MISSING_IN_B).otherwise(MISSING_IN_A)
    lone = counts.where("rows = 1").select("print", issue.alias("issue_type"))
    return tagged.join(lone, "print").select("issue_type", spec.key)


def key_sample(key: Column, fraction: float, buckets: int = 1_000_000) -> Column:
    """Deterministic key sample: the same keys are chosen on both sides and on every run."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))


def sampled_field_mismatch_rate(
    a: DataFrame, b: DataFrame, spec: Spec = CUSTOMER, fraction: float = 0.1, z: float = 1.96
) -> DataFrame:
    """Per-field mismatch rate among comparable pairs of a key-hash sample, with a Wilson interval."""
    pick = key_sample(F.col(spec.key), fraction)
    grid = key_grid(a.where(pick), b.where(pick), spec, with_rows=True).where(comparable())
    diffs = [(~F.col(f"row_a.{f}").eqNullSafe(F.col(f"row_b.{f}"))).cast("int").alias(f) for f in spec.compare]
    per_pair = grid.select(*diffs)
    totals = per_pair.agg(F.count(F.lit(1)).alias("pairs"), *[F.sum(f).alias(f) for f in spec.compare])
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col("pairs").alias("sampled_pairs"), F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias("mismatches"))
            for f in spec.compare
        ]
    )
    n, x = F.col("sampled_pairs"), F.col("mismatches")
    p = x / n
    denom = 1 + z * z / n
    centre = (p + z * z / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denom
    return totals.select(F.inline(rows)).select(
        "field",
        F.lit(fraction).alias("sample_fraction"),
        "sampled_pairs",
        "mismatches",
        F.when(n > 0, p).alias("mismatch_rate"),
        F.when(n > 0, centre - half).alias("rate_low"),
        F.when(n > 0, centre + half).alias("rate_high"),
    )
