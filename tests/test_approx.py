"""Approximate jobs checked against exact answers computed by brute force."""

import time

import pytest
from pyspark.sql import functions as F

from concord.operators import approx, detect, keys
from concord.sources.tables import both_systems, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_keys_within_two_percent(spark, base):
    a, b = both_systems(spark, base)
    counts = keys.key_counts(a, b)
    exact = {s: counts.where(F.col("source_system") == s).count() for s in ("A", "B")}
    exact["either"] = counts.select("customer_id").distinct().count()
    est = {r.scope: r.distinct_keys_estimate for r in approx.approx_distinct_keys(a, b).collect()}
    for scope, n in exact.items():
        assert abs(est[scope] - n) <= 0.02 * n


def test_heavy_keys_bounds(spark, base):
    a, b = both_systems(spark, base)
    counts = keys.key_counts(a, b)
    totals = {r.source_system: r.n for r in counts.groupBy("source_system").agg(F.sum("record_count").alias("n")).collect()}
    exact = {(r.source_system, r.customer_id): r.record_count for r in counts.collect()}
    got = {(r.source_system, r.customer_id): r.estimated_rows for r in approx.approx_heavy_keys(a, b).collect()}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share > 0.01:
            assert key in got
        if share < 0.009:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.01 * exact[key]


def test_heavy_keys_small_partitions_and_skew(spark):
    # Made-up keys: one key holds a third of the rows, spread thinly over many partitions.
    rows = [("K0",)] * 3000 + [(f"K{i}",) for i in range(1, 6001)]
    a = spark.createDataFrame(rows, "customer_id STRING").repartition(37)
    b = spark.createDataFrame([("K1",)], "customer_id STRING")
    got = {(r.source_system, r.customer_id): r.estimated_rows for r in approx.approx_heavy_keys(a, b).collect()}
    assert got[("A", "K0")] == 3000.0
    assert ("B", "K1") in got
    assert not any(k[0] == "A" and k[1] != "K0" for k in got)


def test_heavy_keys_time_grows_no_faster_than_the_rows(spark):
    # Made-up keys: three million different ones in one partition, and one that holds a fiftieth of the rows.
    key = F.when(F.col("id") % 50 == 0, "K").otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))
    a = spark.range(0, 3_000_000, 1, 1).select(key.alias("customer_id"))
    started = time.monotonic()
    got = approx.approx_heavy_keys(a, a.where("false")).collect()
    assert [(r.source_system, r.customer_id) for r in got] == [("A", "K")]
    assert got[0].estimated_rows == pytest.approx(60_000, rel=0.01)
    assert time.monotonic() - started < 60


def test_lag_quantiles_within_two_percent(spark, base):
    updates = read_table(spark, base, "customer_updates").dropDuplicates(["change_id"])
    lags = (
        updates.select(
            "system",
            ((F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))) / 1e6).alias("lag"),
        )
        .toPandas()
    )
    est = {r.system: r for r in approx.approx_lag_quantiles(read_table(spark, base, "customer_updates")).collect()}
    for system, grp in lags.groupby("system", dropna=False):
        vals = sorted(grp["lag"])
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = -(-int(round(q * 100)) * n // 100)
            exact = vals[rank - 1]
            assert abs(getattr(est[system], name) - exact) <= 0.02 * abs(exact) + 1e-9


def test_missing_keys_no_false_findings_and_recall(spark, base):
    a, b = both_systems(spark, base)
    exact = {tuple(r) for r in detect.missing(a, b).collect()}
    got = [tuple(r) for r in approx.approx_missing_keys(a, b).collect()]
    assert len(got) == len(set(got))
    assert set(got) <= exact
    assert len(got) >= 0.99 * len(exact)


def test_missing_keys_of_rows_without_usable_keys(spark):
    # Made-up keys: blank and null ones name nobody; K1 repeats in A and K2 is on both sides.
    a = spark.createDataFrame([("K1",), ("K1",), ("K2",), ("K3",), (" ",), (None,)], "customer_id STRING")
    b = spark.createDataFrame([("K2",), ("K4",), ("",)], "customer_id STRING")
    got = {tuple(r) for r in approx.approx_missing_keys(a, b).collect()}
    assert got == {("MISSING_IN_B", "K3"), ("MISSING_IN_A", "K4")}
    empty = a.where("false")
    assert approx.approx_missing_keys(empty, empty).isEmpty()
    assert [r.distinct_keys_estimate for r in approx.approx_distinct_keys(empty, empty).collect()] == [0, 0, 0]


def test_full_sample_equals_exact_mismatch_counts(spark, base):
    a, b = both_systems(spark, base)
    exact = {r.field: r["count"] for r in detect.field_mismatches(a, b).groupBy("field").count().collect()}
    pairs = keys.comparable_pairs(a, b).count()
    got = {r.field: r for r in approx.sampled_field_mismatch_rate(a, b, fraction=1.0).collect()}
    for field, row in got.items():
        assert row.sampled_pairs == pairs
        assert row.mismatches == exact.get(field, 0)
        assert row.rate_low <= row.mismatch_rate <= row.rate_high
