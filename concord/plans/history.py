"""Jobs over the stored run history (reconciliation_runs, reconciliation_issues)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import history
from concord.plans import runs
from concord.session import scratch_path
from concord.sources import history_store
from concord.sources.tables import both_systems, read_table


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "reconciliation_runs"), read_table(spark, base_dir, "reconciliation_issues")


PER_RUN_SQL = """
SELECT run_id, count(*) AS stored_issues,
       count(*) FILTER (WHERE issue_type = 'DUPLICATE') AS duplicate,
       count(*) FILTER (WHERE issue_type = 'MISSING_IN_A') AS missing_in_a,
       count(*) FILTER (WHERE issue_type = 'MISSING_IN_B') AS missing_in_b,
       count(*) FILTER (WHERE issue_type = 'FIELD_MISMATCH') AS field_mismatch,
       count(*) FILTER (WHERE issue_type = 'INVALID_RECORD') AS invalid_record
FROM reconciliation_issues GROUP BY run_id
"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run with duration and stored issues by type."""
    return history.run_summary(*_tables(spark, base_dir))


RUN_SUMMARY_SQL = f"""
SELECT r.run_id, r.status, r.started_at, r.finished_at,
       ((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0)::DOUBLE AS duration_seconds,
       coalesce(c.stored_issues, 0) AS stored_issues, coalesce(c.duplicate, 0) AS duplicate,
       coalesce(c.missing_in_a, 0) AS missing_in_a, coalesce(c.missing_in_b, 0) AS missing_in_b,
       coalesce(c.field_mismatch, 0) AS field_mismatch, coalesce(c.invalid_record, 0) AS invalid_record
FROM reconciliation_runs r LEFT JOIN ({PER_RUN_SQL}) c USING (run_id)
"""


def orphan_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored issues whose run does not exist."""
    return history.orphan_issues(*_tables(spark, base_dir))


ORPHAN_ISSUES_SQL = """
SELECT * FROM reconciliation_issues i
WHERE NOT EXISTS (SELECT 1 FROM reconciliation_runs r WHERE r.run_id = i.run_id)
"""


def delete_failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains per run id after deleting failed runs with their issues."""
    return history.delete_failed_runs(*_tables(spark, base_dir))


DELETE_FAILED_RUNS_SQL = """
WITH gone AS (SELECT run_id FROM reconciliation_runs WHERE status = 'FAILED'),
r AS (SELECT run_id FROM reconciliation_runs WHERE run_id NOT IN (SELECT run_id FROM gone)),
i AS (SELECT run_id FROM reconciliation_issues WHERE run_id NOT IN (SELECT run_id FROM gone))
SELECT run_id, bool_or(has_run) AS has_run, sum(n)::BIGINT AS issue_rows FROM (
  SELECT run_id, true AS has_run, 0 AS n FROM r UNION ALL SELECT run_id, false, 1 FROM i
) x GROUP BY run_id
"""


def issue_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose recorded issue count disagrees with the stored issues."""
    return history.issue_count_audit(*_tables(spark, base_dir))


ISSUE_COUNT_AUDIT_SQL = f"""
SELECT r.run_id, r.status, r.issue_count, coalesce(c.stored_issues, 0) AS stored_issues
FROM reconciliation_runs r LEFT JOIN ({PER_RUN_SQL}) c USING (run_id)
WHERE r.issue_count IS DISTINCT FROM coalesce(c.stored_issues, 0)
"""


def unfinished_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs never finished or still running, with the issues already stored."""
    return history.unfinished_runs(*_tables(spark, base_dir))


UNFINISHED_RUNS_SQL = f"""
SELECT r.run_id, r.status, r.started_at, coalesce(c.stored_issues, 0) AS stored_issues
FROM reconciliation_runs r LEFT JOIN ({PER_RUN_SQL}) c USING (run_id)
WHERE r.finished_at IS NULL OR r.status = 'RUNNING'
"""


def issue_type_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues of successful runs per day and issue type."""
    return history.issue_type_trend(*_tables(spark, base_dir))


ISSUE_TYPE_TREND_SQL = """
SELECT r.started_at::DATE AS day, i.issue_type, count(*) AS issues
FROM reconciliation_issues i JOIN reconciliation_runs r USING (run_id)
WHERE r.status = 'SUCCEEDED' GROUP BY ALL
"""


def recurring_issue_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys showing one issue type across at least three runs."""
    return history.recurring_issue_keys(*_tables(spark, base_dir))


RECURRING_ISSUE_KEYS_SQL = """
SELECT i.customer_id, i.issue_type, count(DISTINCT i.run_id) AS runs,
       min(r.started_at) AS first_seen_at, max(r.started_at) AS last_seen_at
FROM reconciliation_issues i JOIN reconciliation_runs r USING (run_id)
WHERE i.customer_id IS NOT NULL
GROUP BY i.customer_id, i.issue_type HAVING count(DISTINCT i.run_id) >= 3
"""


def issue_diff_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and resolved issue identities between consecutive successful runs."""
    return history.issue_diff_between_runs(*_tables(spark, base_dir))


ISSUE_DIFF_BETWEEN_RUNS_SQL = """
WITH ok AS (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id
            FROM reconciliation_runs WHERE status = 'SUCCEEDED'),
ids AS (SELECT DISTINCT run_id, issue_type, customer_id, source_system, field FROM reconciliation_issues)
SELECT ok.run_id, ok.previous_run_id, 'new' AS change, c.issue_type, c.customer_id, c.source_system, c.field
FROM ok JOIN ids c ON c.run_id = ok.run_id
WHERE ok.previous_run_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ids p WHERE p.run_id = ok.previous_run_id AND p.issue_type IS NOT DISTINCT FROM c.issue_type
    AND p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.source_system IS NOT DISTINCT FROM c.source_system
    AND p.field IS NOT DISTINCT FROM c.field)
UNION ALL
SELECT ok.run_id, ok.previous_run_id, 'resolved', p.issue_type, p.customer_id, p.source_system, p.field
FROM ok JOIN ids p ON p.run_id = ok.previous_run_id
WHERE NOT EXISTS (
  SELECT 1 FROM ids c WHERE c.run_id = ok.run_id AND p.issue_type IS NOT DISTINCT FROM c.issue_type
    AND p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.source_system IS NOT DISTINCT FROM c.source_system
    AND p.field IS NOT DISTINCT FROM c.field)
"""


def issue_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of each issue identity of the latest successful run."""
    return history.issue_age(*_tables(spark, base_dir))


ISSUE_AGE_SQL = """
WITH ok AS (SELECT run_id, started_at FROM reconciliation_runs WHERE status = 'SUCCEEDED'),
latest AS (SELECT run_id FROM ok ORDER BY started_at DESC, run_id DESC LIMIT 1),
ids AS (SELECT DISTINCT i.run_id, i.issue_type, i.customer_id, i.source_system, i.field, ok.started_at
        FROM reconciliation_issues i JOIN ok USING (run_id))
SELECT issue_type, customer_id, source_system, field, min(started_at) AS first_seen_at, count(*) AS runs_seen
FROM ids GROUP BY issue_type, customer_id, source_system, field
HAVING bool_or(run_id = (SELECT run_id FROM latest))
"""


def run_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly run counts by status and median duration of finished runs."""
    return history.run_duration_stats(read_table(spark, base_dir, "reconciliation_runs"))


RUN_DURATION_STATS_SQL = """
SELECT date_trunc('month', started_at)::DATE AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       median((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0)::DOUBLE AS median_duration_seconds
FROM reconciliation_runs GROUP BY ALL
"""


def repeated_issue_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue rows stored more than once within a run."""
    return history.repeated_issue_rows(read_table(spark, base_dir, "reconciliation_issues"))


REPEATED_ISSUE_ROWS_SQL = """
SELECT run_id, issue_type, customer_id, source_system, field, value_in_a, value_in_b, details, count(*) AS copies
FROM reconciliation_issues GROUP BY ALL HAVING count(*) > 1
"""


def field_mismatch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field mismatches per run and field."""
    return history.field_mismatch_profile(read_table(spark, base_dir, "reconciliation_issues"))


FIELD_MISMATCH_PROFILE_SQL = """
SELECT run_id, field, count(*) AS mismatches FROM reconciliation_issues
WHERE issue_type = 'FIELD_MISMATCH' GROUP BY run_id, field
"""


def run_issue_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful run: issue identities new, resolved and persisting since the previous successful run."""
    return history.run_issue_churn(*_tables(spark, base_dir))


RUN_ISSUE_CHURN_SQL = """
WITH ok AS (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id
            FROM reconciliation_runs WHERE status = 'SUCCEEDED'),
ids AS (SELECT DISTINCT run_id, issue_type, customer_id, source_system, field FROM reconciliation_issues),
pairs AS (SELECT * FROM ok WHERE previous_run_id IS NOT NULL),
c AS (SELECT p.run_id, p.previous_run_id, i.issue_type, i.customer_id, i.source_system, i.field
      FROM pairs p JOIN ids i ON i.run_id = p.run_id),
v AS (SELECT p.run_id, p.previous_run_id, i.issue_type, i.customer_id, i.source_system, i.field
      FROM pairs p JOIN ids i ON i.run_id = p.previous_run_id),
both_ AS (SELECT * FROM c INTERSECT SELECT * FROM v)
SELECT p.run_id, p.previous_run_id,
  (SELECT count(*) FROM (SELECT * FROM c WHERE c.run_id = p.run_id EXCEPT SELECT * FROM v WHERE v.run_id = p.run_id)) AS new_issues,
  (SELECT count(*) FROM (SELECT * FROM v WHERE v.run_id = p.run_id EXCEPT SELECT * FROM c WHERE c.run_id = p.run_id)) AS resolved_issues,
  (SELECT count(*) FROM both_ WHERE both_.run_id = p.run_id) AS persisting_issues
FROM pairs p
"""


def issue_resolution_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue identities resolved by each successful run, with how long they stayed open."""
    return history.issue_resolution_time(*_tables(spark, base_dir))


ISSUE_RESOLUTION_TIME_SQL = f"""
WITH diff AS ({ISSUE_DIFF_BETWEEN_RUNS_SQL}),
ok AS (SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS seq
       FROM reconciliation_runs WHERE status = 'SUCCEEDED'),
appeared AS (SELECT d.*, ok.started_at, ok.seq FROM diff d JOIN ok USING (run_id) WHERE d.change = 'new'),
resolved AS (
  SELECT d.run_id AS resolved_by_run_id, d.issue_type, d.customer_id, d.source_system, d.field,
         coalesce(max(n.started_at), (SELECT min(started_at) FROM ok)) AS first_seen_at, r.started_at AS resolved_at
  FROM diff d JOIN ok r ON r.run_id = d.run_id
  LEFT JOIN appeared n ON n.seq < r.seq AND n.issue_type = d.issue_type AND n.customer_id IS NOT DISTINCT FROM d.customer_id
    AND n.source_system IS NOT DISTINCT FROM d.source_system AND n.field IS NOT DISTINCT FROM d.field
  WHERE d.change = 'resolved'
  GROUP BY ALL
)
SELECT *, ((epoch_us(resolved_at) - epoch_us(first_seen_at)) / 1000000.0)::DOUBLE AS open_seconds FROM resolved
"""


def latest_run_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings whose copy count differs between the two latest successful runs."""
    return history.latest_run_comparison(*_tables(spark, base_dir))


LATEST_RUN_COMPARISON_SQL = """
WITH ok AS (SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS r
            FROM reconciliation_runs WHERE status = 'SUCCEEDED'),
p AS (SELECT (SELECT run_id FROM ok WHERE r = 1) AS latest_run_id, (SELECT run_id FROM ok WHERE r = 2) AS previous_run_id),
c AS (
  SELECT p.latest_run_id, p.previous_run_id, i.issue_type, i.customer_id, i.source_system, i.field,
         i.value_in_a, i.value_in_b, i.details,
         count(*) FILTER (WHERE i.run_id = p.latest_run_id) AS copies_in_latest,
         count(*) FILTER (WHERE i.run_id = p.previous_run_id) AS copies_in_previous
  FROM reconciliation_issues i, p
  WHERE p.previous_run_id IS NOT NULL AND i.run_id IN (p.latest_run_id, p.previous_run_id)
  GROUP BY ALL
)
SELECT * FROM c WHERE copies_in_latest <> copies_in_previous
"""


def backfill_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile both systems as they stood at the end of each day of the feed, and store each day as a run.

    The stored tables of `base_dir` are only read: the new runs go to a history of
    their own in the shared folder, whose ids continue after those in use.
    """
    root = scratch_path(spark, "daily-runs")
    history_store.reserve_ids(spark, root, *_tables(spark, base_dir))
    return runs.backfill_daily_runs(spark, *both_systems(spark, base_dir), read_table(spark, base_dir, "customer_updates"), root)
