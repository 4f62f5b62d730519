"""Write paths: reloads do not stack, failures leave old state readable, retries do not double."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from concord.operators import detect, timeline
from concord.plans import runs
from concord.sources import history_store, landing
from concord.sources.tables import both_systems, read_table
from oracle import bag


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def _poisoned(df, column):
    """A frame whose `column` raises on evaluation: a made-up failure in the middle of a write."""
    return df.withColumn(column, F.when(F.lit(True), F.raise_error(F.lit("made-up failure"))).cast(df.schema[column].dataType))


def test_run_retry_does_not_double_and_failure_is_recorded(spark, base, tmp_path):
    root = str(tmp_path / "history")
    a, b = both_systems(spark, base)
    expected = detect.reconcile(a, b).count()
    runs.run_reconciliation(spark, a, b, root, 7)
    runs.run_reconciliation(spark, a, b, root, 7)
    issues = history_store.read_issues(spark, root)
    assert issues.where("run_id = 7").count() == expected
    assert issues.select("run_id", "issue_id").distinct().count() == expected
    claimed = runs.run_reconciliation(spark, a, b, root)["run_id"]
    assert claimed == 8
    everything = history_store.read_issues(spark, root)
    assert everything.count() == everything.select("issue_id").distinct().count() == 2 * expected
    run = history_store.read_runs(spark, root).where("run_id = 7").collect()
    assert len(run) == 1 and run[0].status == "SUCCEEDED" and run[0].issue_count == expected
    assert (run[0].system_a_record_count, run[0].system_b_record_count) == (a.count(), b.count())
    with pytest.raises(Exception):
        history_store.record_run(spark, root, 7, _poisoned(detect.reconcile(a, b), "details"), a, b)
    failed = history_store.read_runs(spark, root).where("run_id = 7").collect()
    assert len(failed) == 1 and failed[0].status == "FAILED" and failed[0].finished_at is not None


def test_run_ids_may_have_any_size_and_need_no_sort(spark, base, tmp_path):
    root = str(tmp_path / "history")
    a, b = both_systems(spark, base)
    findings = detect.reconcile(a, b).limit(50)
    for run_id in (20260815, 2**63 - 1, 4):
        history_store.record_run(spark, root, run_id, findings, a, b)
    assert history_store.record_run(spark, root, None, findings, a, b)["run_id"] == 20260816
    issues = history_store.read_issues(spark, root)
    assert issues.count() == issues.select("issue_id").distinct().count() == 200
    plan = history_store._with_issue_ids(spark, root, findings)._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan
    first = history_store.claim_issue_ids(spark, root, 3 * history_store.ISSUE_BLOCK)
    assert history_store.claim_issue_ids(spark, root, 1) == first + 3 * history_store.ISSUE_BLOCK


def test_a_finding_of_many_runs_is_numbered_once(spark, tmp_path, monkeypatch):
    # Made-up findings: each key is missing in B in three runs, but for one that is missing in two.
    rows = [("MISSING_IN_B", f"K{k}", None, None, None, None, None, [4, 5, 6][k == 0 :]) for k in range(50)]
    findings = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in detect.ISSUE_COLUMNS) + ", run_ids ARRAY<BIGINT>")
    number, sizes = history_store.number_rows, []
    monkeypatch.setattr(history_store, "number_rows", lambda df: sizes.append(df.count()) or number(df))
    root = str(tmp_path / "history")
    history_store.record_runs(spark, root, findings, {run: (1, 1) for run in (4, 5, 6, 7)})
    assert sizes == [50]
    issues = history_store.read_issues(spark, root).collect()
    assert collections.Counter(r.run_id for r in issues) == {4: 49, 5: 50, 6: 50}
    assert len({r.issue_id for r in issues}) == 149
    assert {r.run_id: r.issue_count for r in history_store.read_runs(spark, root).collect()} == {4: 49, 5: 50, 6: 50, 7: 0}


def test_stored_history_grows_as_if_built_at_once(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path / "history")
    a, b = both_systems(spark, base)
    updates = read_table(spark, base, "customer_updates")
    for part in (2, 0, 1, 1):  # out of order, and one part twice
        path = runs.write_history(spark, a, b, updates.where(F.pmod("change_id", F.lit(3)) == part), root)
    want = timeline.customer_history(a, b, updates)
    assert bag(tuple(r) for r in spark.read.parquet(path).collect()) == bag(tuple(r) for r in want.collect())


def test_delete_failed_runs_leaves_no_orphans(spark, base, tmp_path):
    root = str(tmp_path / "history")
    a, b = both_systems(spark, base)
    runs.run_reconciliation(spark, a, b, root, 1)
    with pytest.raises(Exception):
        history_store.record_run(spark, root, 2, _poisoned(detect.reconcile(a, b), "details"), a, b)
    history_store.delete_failed_runs(spark, root)
    remaining = history_store.read_runs(spark, root)
    assert [r.run_id for r in remaining.collect()] == [1]
    issues = history_store.read_issues(spark, root)
    assert issues.where("run_id = 2").count() == 0
    assert issues.join(remaining, "run_id", "left_anti").count() == 0


def test_conform_orders_types_and_checks_lengths(spark):
    # Made-up records: one with an extra column, one over the name limit only by spaces.
    rows = [("K1", "Ann", "a@b.io", "Oslo", "ACTIVE", "2024-01-01 00:00:00", "extra"),
            ("K2", "B" * 100 + "   ", "b@b.io", "Rome", "ACTIVE", None, "extra")]
    df = spark.createDataFrame(rows, "customer_id STRING, name STRING, email STRING, city STRING, status STRING, updated_at STRING, junk STRING")
    out = landing.conform(df)
    assert out.columns == ["customer_id", "name", "email", "city", "status", "updated_at"]
    got = {r.customer_id: r for r in out.collect()}
    assert len(got["K2"].name) == 100 and str(got["K1"].updated_at) == "2024-01-01 00:00:00"
    with pytest.raises(ValueError):
        landing.conform(df.drop("city"))
    too_long = spark.createDataFrame([("K3" * 11, "x", "x@y.io", "c", "ACTIVE", None, "")], df.schema)
    with pytest.raises(Exception):
        landing.conform(too_long).collect()
