"""Results over times without a zone must not depend on the session's time zone."""

import pytest

from concord.operators.approx import approx_heavy_keys
from concord.operators.history import latest_run_comparison
from concord.plans import changes, history


@pytest.mark.parametrize("job", [changes.snapshot_as_of, changes.late_changes, history.issue_type_trend])
def test_same_rows_in_any_time_zone(spark, data_dir, job):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(str, job(spark, f"{data_dir}/sf0.001").collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]


def test_heavy_key_shares_are_of_all_rows(spark):
    # Made-up keys: 0.8 % of all rows have K, and a fifth of the rows have no key.
    rows = [("K",)] * 80 + [(None,)] * 2000 + [(f"k{i}",) for i in range(7920)]
    frame = spark.createDataFrame(rows, "customer_id string")
    assert approx_heavy_keys(frame, frame).collect() == []


def test_single_run_has_nothing_to_compare(spark, data_dir):
    runs = spark.read.parquet(f"{data_dir}/sf0.001/reconciliation_runs.parquet")
    issues = spark.read.parquet(f"{data_dir}/sf0.001/reconciliation_issues.parquet")
    run = issues.join(runs.where("status = 'SUCCEEDED'"), "run_id").first()["run_id"]
    assert latest_run_comparison(runs.where(runs.run_id == run), issues).collect() == []
