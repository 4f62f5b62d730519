"""The stored issue log and run history.

Layout under a root folder: `runs/v=<version>/run_id=<id>/` and
`issues/v=<version>/run_id=<id>/`. A run is marked RUNNING, writes its
issues and then its final run row, each into its own run_id partition with
Spark's overwrite. A run restarted under the same id replaces its earlier
attempt instead of doubling it, and a run killed on the way never reads as
SUCCEEDED. Run ids, and issue ids in blocks, are claimed by creating marker files,
which only one of several jobs can do, so both are unique over the whole
history. Deleting runs writes new versions of both tables (issues first), so no
reader ever sees an issue of a deleted run, even after a crash mid-way.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.ordering import number_rows
from concord.operators import history
from concord.operators.detect import ISSUE_COLUMNS
from concord.sources import store
from concord.sources.tables import ISSUES_SCHEMA, RUNS_SCHEMA

ISSUE_ROW_SCHEMA = ", ".join(c for c in ISSUES_SCHEMA.split(", ") if not c.startswith("run_id"))
RUN_ROW_SCHEMA = ", ".join(c for c in RUNS_SCHEMA.split(", ") if not c.startswith("run_id"))

# Issue ids are claimed in blocks of this many. They don't depend on run ids, which may have any value.
ISSUE_BLOCK = 1 << 24
# New run ids stay below this, however large the ids are that callers chose themselves.
LARGEST_CLAIM = 1 << 62


def _current(spark: SparkSession, root: str, row_schema: str) -> str:
    path = store.latest_path(spark, root)
    if path is None:
        path = store.write_version(spark.createDataFrame([], row_schema), root)
    return path


def _columns(schema: str) -> list[str]:
    return [c.split(" ")[0] for c in schema.split(", ")]


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return store.read_latest(spark, f"{root}/runs", RUNS_SCHEMA).select(*_columns(RUNS_SCHEMA))


def read_issues(spark: SparkSession, root: str) -> DataFrame:
    return store.read_latest(spark, f"{root}/issues", ISSUES_SCHEMA).select(*_columns(ISSUES_SCHEMA))


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def claim_run_ids(spark: SparkSession, root: str, count: int = 1) -> list[int]:
    """Run ids above those of stored runs and issues that no other job gets, ascending.

    A claim is a file that is created only if absent, which HDFS and local file
    systems do atomically.
    """
    used = read_runs(spark, root).select("run_id").unionByName(read_issues(spark, root).select("run_id"))
    stored = used.where(F.col("run_id") < LARGEST_CLAIM).agg(F.max("run_id")).first()[0] or 0
    run_id, found = max(stored, *store.claimed(spark, f"{root}/run_ids"), 0), []
    while len(found) < count:
        run_id += 1
        if store.claim(spark, f"{root}/run_ids/{run_id}"):
            found.append(run_id)
    return found


def claim_issue_ids(spark: SparkSession, root: str, count: int) -> int:
    """The first of `count` consecutive issue ids that no other run gets."""
    folder = f"{root}/issue_ids"
    blocks = max(1, -(-count // ISSUE_BLOCK))
    taken = store.claimed(spark, folder)
    if taken:
        first = max(taken) + 1
    else:
        first = (read_issues(spark, root).agg(F.max("issue_id")).first()[0] or 0) // ISSUE_BLOCK + 1
    block = first
    while block < first + blocks:
        if not store.claim(spark, f"{folder}/{block}"):
            first = block + 1  # another job took it: begin anew behind it
        block += 1
    return first * ISSUE_BLOCK


def reserve_ids(spark: SparkSession, root: str, runs: DataFrame, issues: DataFrame) -> None:
    """Keep the ids of runs and issues that are stored elsewhere from being given to new ones."""
    run_ids = runs.select("run_id").unionByName(issues.select("run_id")).agg(F.max("run_id")).first()[0]
    issue_id = issues.agg(F.max("issue_id")).first()[0]
    for folder, number in (("run_ids", run_ids), ("issue_ids", None if issue_id is None else issue_id // ISSUE_BLOCK)):
        if number is not None and number >= 0:
            store.claim(spark, f"{root}/{folder}/{number}")


def _with_issue_ids(spark: SparkSession, root: str, findings: DataFrame) -> DataFrame:
    """Number findings where they lie and add an issue_id unique over the whole history."""
    numbered = number_rows(findings)
    count = (numbered.agg(F.max("seq")).first()[0] or 0) + 1
    return numbered.withColumn("issue_id", F.col("seq") + claim_issue_ids(spark, root, count)).drop("seq")


def record_run(
    spark: SparkSession,
    root: str,
    run_id: int | None,
    findings: DataFrame,
    a: DataFrame,
    b: DataFrame,
) -> dict[str, object]:
    """Store `findings` under `run_id` (None: a newly claimed id), then the run row (start, finish, status, counts).

    On failure the run row is still written, with status FAILED, and the error is raised.
    """
    started = _now()
    run_id = claim_run_ids(spark, root)[0] if run_id is None else run_id
    issues_path = f"{_current(spark, f'{root}/issues', ISSUE_ROW_SCHEMA)}/run_id={run_id}"
    runs_path = f"{_current(spark, f'{root}/runs', RUN_ROW_SCHEMA)}/run_id={run_id}"

    def write_run(*values: object) -> None:
        spark.createDataFrame([(started, *values)], RUN_ROW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(runs_path)

    write_run(None, "RUNNING", None, None, 0)
    status, a_rows, b_rows, n_issues, error = "FAILED", None, None, 0, None
    try:
        _with_issue_ids(spark, root, findings.select(*ISSUE_COLUMNS)).select("issue_id", *ISSUE_COLUMNS).write.mode("overwrite").parquet(issues_path)
        n_issues = spark.read.schema(ISSUE_ROW_SCHEMA).parquet(issues_path).count()
        a_rows, b_rows = a.count(), b.count()
        status = "SUCCEEDED"
    except Exception as exc:
        error = exc
    write_run(_now(), status, a_rows, b_rows, n_issues)
    if error is not None:
        raise error
    return {"run_id": run_id, "status": status, "issues": n_issues, "system_a_rows": a_rows, "system_b_rows": b_rows}


def record_runs(spark: SparkSession, root: str, findings: DataFrame, records: dict[int, tuple[int, int]]) -> None:
    """Store the findings of several runs, then their run rows.

    `findings` has run_ids, the runs that a finding belongs to, besides the issue
    columns; `records` gives the rows read from A and B for each run. A run reads as
    RUNNING until the issues of all are complete. Called again with the same ids it
    replaces what is there.

    A finding is numbered once for all its runs, and each run is written on its own,
    so nothing is sorted or kept with a row for each run but the issues themselves.
    """
    started = _now()
    issues_root = _current(spark, f"{root}/issues", ISSUE_ROW_SCHEMA)
    runs_root = _current(spark, f"{root}/runs", RUN_ROW_SCHEMA)

    def write_runs(finished: datetime.datetime | None, status: str, issues: dict[int, int]) -> None:
        rows = [(run, started, finished, status, *(counts if finished else (None, None)), issues.get(run, 0)) for run, counts in records.items()]
        frame = spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1)
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(runs_root)

    write_runs(None, "RUNNING", {})
    try:
        numbered = number_rows(findings.select("run_ids", *ISSUE_COLUMNS))
        found = dict(numbered.select(F.explode("run_ids").alias("run_id")).groupBy("run_id").count().collect())
        count = (numbered.agg(F.max("seq")).first()[0] or 0) + 1
        for run in records:
            issue_id = (F.col("seq") + claim_issue_ids(spark, root, count)).alias("issue_id")
            own = numbered.where(F.array_contains("run_ids", F.lit(run).cast("bigint"))).select(issue_id, *ISSUE_COLUMNS)
            own.write.mode("overwrite").option("compression", "zstd").parquet(f"{issues_root}/run_id={run}")
    except Exception:
        write_runs(_now(), "FAILED", {})
        raise
    write_runs(_now(), "SUCCEEDED", found)


def delete_runs(spark: SparkSession, root: str, run_ids: DataFrame) -> None:
    """Remove runs and all their issues: new issue version first, then new run version."""
    runs, issues = read_runs(spark, root), read_issues(spark, root)
    kept_runs, kept_issues = history.delete_runs(runs, issues, run_ids)
    store.write_version(kept_issues, f"{root}/issues", partition_by=["run_id"])
    store.write_version(kept_runs, f"{root}/runs", partition_by=["run_id"])


def delete_failed_runs(spark: SparkSession, root: str) -> None:
    delete_runs(spark, root, history.failed_run_ids(read_runs(spark, root)))
