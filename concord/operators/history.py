"""Reports over the stored run history: runs and the issues stored under them.

Issues are always aggregated per run (map-side partial aggregation) before
they meet the run table, so the join sees one row per run and issue type
rather than every issue row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.ordering import number_rows, with_previous
from concord.functions.rules import ISSUE_TYPES
from concord.functions.timing import seconds_between

IDENTITY = ("issue_type", "customer_id", "source_system", "field")
SUCCEEDED, FAILED, RUNNING = "SUCCEEDED", "FAILED", "RUNNING"


def _issues_per_run(issues: DataFrame, by_type: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("stored_issues")]
    if by_type:
        aggs += [F.count_if(F.col("issue_type") == t).alias(t.lower()) for t in ISSUE_TYPES]
    return issues.groupBy("run_id").agg(*aggs)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def run_summary(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per run with its duration and stored issues by type (0 when none)."""
    counts = _issues_per_run(issues, by_type=True)
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        "status",
        "started_at",
        "finished_at",
        seconds_between("started_at", "finished_at").alias("duration_seconds"),
        _zero("stored_issues"),
        *[_zero(t.lower()) for t in ISSUE_TYPES],
    )


def orphan_issues(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues whose run_id matches no run of any status."""
    return issues.join(runs.select("run_id"), "run_id", "left_anti").select(*issues.columns)


def failed_run_ids(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == FAILED).select("run_id")


def delete_runs(runs: DataFrame, issues: DataFrame, run_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs and issues with the given runs and all their issues removed (orphans of other runs stay)."""
    ids = run_ids.select("run_id")
    return runs.join(ids, "run_id", "left_anti"), issues.join(ids, "run_id", "left_anti")


def remaining_per_run(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per run_id in either table: whether a run row exists and how many issue rows it has."""
    r = runs.select("run_id", F.lit(True).alias("has_run"), F.lit(0).cast("bigint").alias("n"))
    i = issues.select("run_id", F.lit(False).alias("has_run"), F.lit(1).cast("bigint").alias("n"))
    return r.unionByName(i).groupBy("run_id").agg(
        F.max("has_run").alias("has_run"), F.sum("n").alias("issue_rows")
    )


def delete_failed_runs(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """What remains per run id once every FAILED run and its issues are deleted."""
    kept_runs, kept_issues = delete_runs(runs, issues, failed_run_ids(runs))
    return remaining_per_run(kept_runs, kept_issues)


def issue_count_audit(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Runs whose recorded issue_count differs from the issue rows stored for them."""
    counts = _issues_per_run(issues)
    return (
        runs.join(counts, "run_id", "left")
        .select("run_id", "status", "issue_count", _zero("stored_issues"))
        .where(~F.col("issue_count").eqNullSafe(F.col("stored_issues")))
    )


def unfinished_runs(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Runs with no finish time or still RUNNING, with the issues already stored."""
    open_runs = runs.where(F.col("finished_at").isNull() | (F.col("status") == RUNNING))
    return open_runs.join(_issues_per_run(issues), "run_id", "left").select(
        "run_id", "status", "started_at", _zero("stored_issues")
    )


def _successful(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == SUCCEEDED)


def issue_type_trend(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues of successful runs per calendar day (of the run's start) and issue type."""
    per_run = issues.groupBy("run_id", "issue_type").agg(F.count(F.lit(1)).alias("n"))
    ok = _successful(runs).select("run_id", F.to_date("started_at").alias("day"))
    return per_run.join(ok, "run_id").groupBy("day", "issue_type").agg(F.sum("n").alias("issues"))


def recurring_issue_keys(runs: DataFrame, issues: DataFrame, min_runs: int = 3) -> DataFrame:
    """Keys showing the same issue type in at least `min_runs` distinct existing runs."""
    seen = (
        issues.where(F.col("customer_id").isNotNull())
        .select("customer_id", "issue_type", "run_id")
        .distinct()
        .join(runs.select("run_id", "started_at"), "run_id")
    )
    return (
        seen.groupBy("customer_id", "issue_type")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
        .where(F.col("runs") >= min_runs)
    )


def _identities(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Distinct (run_id, identity) of successful runs; grouping treats nulls as equal."""
    ok = _successful(runs).select("run_id", "started_at")
    return issues.select("run_id", *IDENTITY).distinct().join(ok, "run_id")


def _identity_presence(runs: DataFrame, issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per consecutive pair of successful runs and identity: whether it is in the run (in_cur) and in the previous one (in_prev)."""
    ok = _successful(runs).select("run_id", "started_at")
    pairs = with_previous(ok, ["started_at", "run_id"], "run_id", "previous_run_id").where(
        F.col("previous_run_id").isNotNull()
    )
    ids = _identities(runs, issues).select("run_id", *IDENTITY)
    current = ids.join(pairs, "run_id").select(
        "run_id", "previous_run_id", *IDENTITY, F.lit(1).alias("in_cur"), F.lit(0).alias("in_prev")
    )
    before = ids.withColumnRenamed("run_id", "previous_run_id").join(pairs, "previous_run_id").select(
        "run_id", "previous_run_id", *IDENTITY, F.lit(0).alias("in_cur"), F.lit(1).alias("in_prev")
    )
    presence = current.unionByName(before).groupBy("run_id", "previous_run_id", *IDENTITY).agg(
        F.max("in_cur").alias("in_cur"), F.max("in_prev").alias("in_prev")
    )
    return presence, pairs


def issue_diff_between_runs(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per successful run after the first: identities new since, and resolved since, the previous one."""
    presence, _ = _identity_presence(runs, issues)
    change = F.when((F.col("in_cur") == 1) & (F.col("in_prev") == 0), "new").when(
        (F.col("in_cur") == 0) & (F.col("in_prev") == 1), "resolved"
    )
    return presence.select("run_id", "previous_run_id", change.alias("change"), *IDENTITY).where(
        F.col("change").isNotNull()
    )


def run_issue_churn(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per successful run after the first: identities new, resolved and persisting since the previous successful run."""
    presence, pairs = _identity_presence(runs, issues)
    cur, prev = F.col("in_cur") == 1, F.col("in_prev") == 1
    counts = presence.groupBy("run_id", "previous_run_id").agg(
        F.count_if(cur & ~prev).alias("new_issues"),
        F.count_if(prev & ~cur).alias("resolved_issues"),
        F.count_if(cur & prev).alias("persisting_issues"),
    )
    return pairs.join(counts, ["run_id", "previous_run_id"], "left").select(
        "run_id", "previous_run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_issues", "resolved_issues", "persisting_issues")]
    )


def issue_resolution_time(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per issue identity resolved by a successful run: since when it was open and for how long.

    An issue that went away and came back counts from its return. Successful
    runs are numbered in order of start; an identity's unbroken stretch of runs
    keeps the same difference between run number and its own row number, and
    the run after the stretch resolved it.
    """
    ok = number_rows(_successful(runs).select("run_id", "started_at"), ["started_at", "run_id"])
    seen = issues.select("run_id", *IDENTITY).distinct().join(ok, "run_id")
    place = F.row_number().over(Window.partitionBy(*IDENTITY).orderBy("seq"))
    stretches = seen.withColumn("stretch", F.col("seq") - place).groupBy(*IDENTITY, "stretch").agg(
        F.min("started_at").alias("first_seen_at"), (F.max("seq") + 1).alias("seq")
    )
    resolving = ok.select("seq", F.col("run_id").alias("resolved_by_run_id"), F.col("started_at").alias("resolved_at"))
    return stretches.join(resolving, "seq").select(
        "resolved_by_run_id",
        *IDENTITY,
        "first_seen_at",
        "resolved_at",
        seconds_between("first_seen_at", "resolved_at").alias("open_seconds"),
    )


def latest_run_comparison(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Findings whose copy count differs between the two latest successful runs (values included, nulls equal).

    The two run ids come from two global aggregates over the run table; the
    issues of those runs are compared in one aggregation on every issue column.
    """
    ok = _successful(runs).select("run_id", "started_at")
    order = F.struct("started_at", "run_id")
    latest = ok.agg(F.max(order).getField("run_id").alias("latest_run_id"))
    previous = (
        ok.crossJoin(F.broadcast(latest))
        .where(F.col("run_id") != F.col("latest_run_id"))
        .agg(F.max(order).getField("run_id").alias("previous_run_id"))
    )
    # One row each, then one for each of the two runs: bounded, safe to broadcast. A single run has nothing to compare with.
    pair = latest.crossJoin(previous).where("previous_run_id is not null")
    pair = F.broadcast(pair.withColumn("run_id", F.explode(F.array("latest_run_id", "previous_run_id"))))
    cols = [c for c in issues.columns if c not in ("issue_id", "run_id")]
    tagged = issues.join(pair, "run_id")
    counts = tagged.groupBy("latest_run_id", "previous_run_id", *cols).agg(
        F.count_if(F.col("run_id") == F.col("latest_run_id")).alias("copies_in_latest"),
        F.count_if(F.col("run_id") == F.col("previous_run_id")).alias("copies_in_previous"),
    )
    return counts.where(F.col("copies_in_latest") != F.col("copies_in_previous")).select(
        "latest_run_id", "previous_run_id", *cols, "copies_in_latest", "copies_in_previous"
    )


def issue_age(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """For the latest successful run's identities: first sighting and number of successful runs holding each."""
    ok = _successful(runs)
    latest = ok.agg(F.max(F.struct("started_at", "run_id")).getField("run_id").alias("latest_run_id"))
    ids = _identities(runs, issues)
    flagged = ids.crossJoin(F.broadcast(latest))
    return (
        flagged.groupBy(*IDENTITY)
        .agg(
            F.min("started_at").alias("first_seen_at"),
            F.count(F.lit(1)).alias("runs_seen"),
            F.max((F.col("run_id") == F.col("latest_run_id")).cast("int")).alias("in_latest"),
        )
        .where(F.col("in_latest") == 1)
        .select(*IDENTITY, "first_seen_at", "runs_seen")
    )


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Monthly run counts by status and the median duration of finished runs."""
    duration = seconds_between("started_at", "finished_at")
    return runs.groupBy(F.trunc("started_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == RUNNING).alias("running"),
        F.median(duration).cast("double").alias("median_duration_seconds"),
    )


def repeated_issue_rows(issues: DataFrame) -> DataFrame:
    """Groups of issue rows equal in every column but issue_id (nulls equal) holding more than one row."""
    cols = [c for c in issues.columns if c != "issue_id"]
    return (
        issues.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def field_mismatch_profile(issues: DataFrame) -> DataFrame:
    """FIELD_MISMATCH rows per run and field."""
    return (
        issues.where(F.col("issue_type") == "FIELD_MISMATCH")
        .groupBy("run_id", "field")
        .agg(F.count(F.lit(1)).alias("mismatches"))
    )
