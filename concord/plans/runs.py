"""Jobs that write: loads, reconciliation runs, fault planting and feed merges.

Each writes whole new versions (or a run's own partitions) so that a failure
leaves the previous state readable and a rerun never stacks rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.ordering import number_rows
from concord.operators import changes, detect, faults, repair, timeline
from concord.operators.detect import ISSUE_COLUMNS
from concord.sources import history_store, snapshots, store
from concord.sources.tables import UPDATES_SCHEMA, read_table

MANIFEST_SCHEMA = (
    "issue_type STRING, customer_id STRING, source_system STRING, field STRING, value_in_a STRING, "
    "value_in_b STRING, record_count BIGINT, reason STRING, value STRING"
)


EFFECTIVE_CHANGES_SCHEMA = (
    "source_system STRING, customer_id STRING, event_time TIMESTAMP_NTZ, change_id BIGINT, op STRING, "
    "name STRING, email STRING, city STRING, status STRING, updated_at TIMESTAMP_NTZ"
)
BACKFILL_SCHEMA = "day DATE, run_id BIGINT, system_a_record_count BIGINT, system_b_record_count BIGINT"


class PlanTargetsMissing(ValueError):
    """Raised when a fault plan names keys the baseline does not hold."""


def load_from_landing(spark: SparkSession, base_dir: str, snapshot_root: str) -> dict[str, object]:
    """Load the landing lines of `base_dir` into a new snapshot version under `snapshot_root`."""
    return snapshots.load_customer_snapshots(spark, read_table(spark, base_dir, "customer_landing"), snapshot_root)


def run_reconciliation(spark: SparkSession, a: DataFrame, b: DataFrame, history_root: str, run_id: int | None = None) -> dict[str, object]:
    """Reconcile A and B and store the issues under `run_id`, or under a newly claimed id."""
    return history_store.record_run(spark, history_root, run_id, detect.reconcile(a, b), a, b)


def run_from_snapshot(spark: SparkSession, snapshot_root: str, history_root: str, run_id: int | None = None) -> dict[str, object]:
    a, b = snapshots.read_systems(spark, snapshot_root)
    return run_reconciliation(spark, a, b, history_root, run_id)


def reconcile_extracts(spark: SparkSession, lines: DataFrame, snapshot_root: str, history_root: str) -> dict[str, object]:
    """Load the newest extracts of both systems as one snapshot, reconcile them and store the run.

    Unusable lines are set aside with their reason. A load that fails leaves the
    previous snapshot as it is, and no run.
    """
    snapshots.load_customer_snapshots(spark, lines, snapshot_root, newest_only=True)
    return run_from_snapshot(spark, snapshot_root, history_root)


def plant_faults(
    spark: SparkSession, base: DataFrame, plan: DataFrame, out_root: str, strict: bool = False
) -> dict[str, str]:
    """Plant a fault plan: quarantine rejected plan rows, write A and B as one snapshot, then the manifest.

    With `strict`, any plan target absent from the baseline stops the job before anything is written.
    """
    if strict and not faults.require_keys(base, plan).isEmpty():
        raise PlanTargetsMissing("fault plan targets keys the baseline does not hold")
    a, b, manifest, rejected = faults.inject_faults(base, plan)
    version = store.new_version()
    rejected_path = store.write_version(rejected, f"{out_root}/rejected_plan", version=version)
    tagged = a.select(F.lit("A").alias("source_system"), F.lit(None).cast("bigint").alias("id"), "*").unionByName(
        b.select(F.lit("B").alias("source_system"), F.lit(None).cast("bigint").alias("id"), "*")
    )
    numbered = tagged.withColumn("id", F.monotonically_increasing_id())
    snapshot_path = snapshots.write_snapshot(numbered, out_root, version=version)
    manifest_path = f"{out_root}/manifest/v={version}"
    manifest.write.mode("errorifexists").json(manifest_path)
    return {"snapshot": snapshot_path, "manifest": manifest_path, "rejected": rejected_path}


def read_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete manifest (JSON lines, one fault per line)."""
    path = store.latest_path(spark, f"{out_root}/manifest")
    if path is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def merge_feed(spark: SparkSession, snapshot_root: str, updates: DataFrame) -> dict[str, str]:
    """Merge a change feed into the newest snapshot: ignored changes first, then the new snapshot version.

    Rerunning with the same feed writes an identical snapshot (kept and
    upserted rows keep their ids), so the merge is idempotent.
    """
    a, b = snapshots.read_systems(spark, snapshot_root)
    version = store.new_version()
    ignored_path = store.write_version(changes.ignored_changes(updates), f"{snapshot_root}/ignored_changes", version=version)
    merged = changes.apply_changes(a, b, updates)
    return {"snapshot": snapshots.write_snapshot(merged, snapshot_root, version=version), "ignored": ignored_path}


def run_incremental(
    spark: SparkSession,
    snapshot_root: str,
    updates: DataFrame,
    history_root: str,
    run_id: int,
    previous_run_id: int,
) -> dict[str, object]:
    """Merge the feed, then store a new run: the previous run's issues of untouched keys plus fresh findings of touched keys."""
    base_a, base_b = snapshots.read_systems(spark, snapshot_root)
    fresh = changes.incremental_reconcile(base_a, base_b, updates)
    merge_feed(spark, snapshot_root, updates)
    a, b = snapshots.read_systems(spark, snapshot_root)
    previous = history_store.read_issues(spark, history_root).where(F.col("run_id") == previous_run_id)
    kept = previous.join(changes.touched_keys(updates), "customer_id", "left_anti").select(*ISSUE_COLUMNS)
    return history_store.record_run(spark, history_root, run_id, kept.unionByName(fresh.select(*ISSUE_COLUMNS)), a, b)


def write_repairs(spark: SparkSession, a: DataFrame, b: DataFrame, root: str, at: datetime.datetime, after: int = 0) -> dict[str, str]:
    """Write the repairs of both systems as a change feed, and the findings they leave open for stewards.

    All changes happen `at` one moment and have ids above `after`: pass the time of
    the repair and the greatest change_id in use, so that they win over earlier ones.
    """
    moment = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    changes_ = number_rows(repair.repair_changes(a, b)).withColumn("change_id", F.col("seq") + after + 1)
    feed = changes_.withColumn("event_time", moment).withColumn("ingested_at", moment)
    version = store.new_version()
    left = store.write_version(repair.open_findings(a, b), f"{root}/open_findings", version=version)
    columns = [c.split(" ")[0] for c in UPDATES_SCHEMA.split(", ")]
    return {"feed": store.write_version(feed.select(*columns), f"{root}/repairs", version=version), "open_findings": left}


def write_history(spark: SparkSession, a: DataFrame, b: DataFrame, updates: DataFrame, root: str) -> str:
    """Add changes to the stored customer history under `root`; return the folder of its new version.

    `a` and `b` are the starting rows. Changes may arrive late, again or in
    pieces: the effective ones are kept beside the history, so it always equals one
    built from all changes at once.
    """
    version = store.new_version()
    earlier = store.read_latest(spark, f"{root}/effective_changes", EFFECTIVE_CHANGES_SCHEMA)
    merged = timeline.latest_of_moment(earlier.unionByName(timeline.effective_changes(updates)))
    path = store.write_version(merged, f"{root}/effective_changes", version=version)
    known = spark.read.schema(EFFECTIVE_CHANGES_SCHEMA).parquet(path)
    return store.write_version(timeline.history_of_changes(a, b, known), f"{root}/history", version=version)


def backfill_daily_runs(
    spark: SparkSession, a: DataFrame, b: DataFrame, updates: DataFrame, root: str, name: str = "daily", days_at_once: int = 31
) -> DataFrame:
    """Store one full reconciliation for each day of the feed, as both systems stood at its end.

    Returns day, run_id, system_a_record_count, system_b_record_count and
    issue_count from the stored runs. `a` and `b` are the starting rows.

    The run ids of all days are claimed first and kept under `name`. A job that
    was stopped goes on with them: finished days are left alone, others replace
    what their earlier attempt left. One job at a time may run under a name. The
    findings of all days come from one pass over the feed; `days_at_once` days are
    written together, the unit of work that a stopped job repeats.
    """
    plan_root = f"{root}/backfills/{name}"
    if store.latest_path(spark, plan_root) is None:
        days = timeline.rows_by_day(a, b, updates).orderBy("day").collect()
        rows = [(r.day, run_id, r.a, r.b) for r, run_id in zip(days, history_store.claim_run_ids(spark, root, len(days)))]
        store.write_version(spark.createDataFrame(rows, BACKFILL_SCHEMA).coalesce(1), plan_root)
    plan = store.read_latest(spark, plan_root, BACKFILL_SCHEMA)
    done = history_store.read_runs(spark, root).where("status = 'SUCCEEDED'").select("run_id", "issue_count")
    open_days = plan.join(done, "run_id", "left_anti").orderBy("day").collect()
    if open_days:
        findings = store.scratch_table(timeline.findings_by_day(a, b, updates), "daily-findings")
    for first in range(0, len(open_days), days_at_once):
        part = open_days[first : first + days_at_once]
        run_of_day = F.create_map(*[x for r in part for x in (F.lit(r.day), F.lit(r.run_id).cast("bigint"))])
        run_ids = F.transform(timeline.covered_days([r.day for r in part]), lambda day: run_of_day[day])
        found = findings.withColumn("run_ids", run_ids).where(F.size("run_ids") > 0)
        history_store.record_runs(spark, root, found, {r.run_id: (r.system_a_record_count, r.system_b_record_count) for r in part})
    return plan.join(history_store.read_runs(spark, root).select("run_id", "issue_count"), "run_id").select(
        "day", "run_id", "system_a_record_count", "system_b_record_count", "issue_count"
    )
