"""Reports over the run history on small made-up histories."""

import datetime

from concord.operators import history
from concord.sources.tables import ISSUES_SCHEMA, RUNS_SCHEMA


def _history(spark, days_held, days):
    """A made-up history: one successful run a day, and one issue stored on the given days."""
    start = datetime.datetime(2024, 1, 1)
    runs = [(d, start + datetime.timedelta(days=d), start + datetime.timedelta(days=d, hours=1), "SUCCEEDED", 1, 1, 0) for d in days]
    issues = [(d, d, "MISSING_IN_B", "K1", None, None, None, None, None) for d in days_held]
    return spark.createDataFrame(runs, RUNS_SCHEMA), spark.createDataFrame(issues, ISSUES_SCHEMA)


def test_a_reopened_issue_counts_from_its_return(spark):
    runs, issues = _history(spark, days_held=[1, 9], days=range(1, 12))
    got = {r.resolved_by_run_id: r.open_seconds for r in history.issue_resolution_time(runs, issues).collect()}
    assert got == {2: 86400.0, 10: 86400.0}


def test_an_issue_of_the_latest_run_is_not_resolved(spark):
    runs, issues = _history(spark, days_held=[2, 3], days=[1, 2, 3])
    assert history.issue_resolution_time(runs, issues).isEmpty()
