"""Customer snapshots: both systems written together as one version, read back by system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.sources import landing, store
from concord.sources.tables import CUSTOMER_SCHEMA

SNAPSHOT_SCHEMA = "source_system STRING, " + CUSTOMER_SCHEMA
QUARANTINE_SCHEMA = "record_no BIGINT, batch_id STRING, reason STRING"


def write_snapshot(rows: DataFrame, root: str, version: str | None = None) -> str:
    """Write tagged rows (source_system + customer columns) as one new snapshot version."""
    cols = [c.split(" ")[0] for c in SNAPSHOT_SCHEMA.split(", ")]
    return store.write_version(rows.select(*cols), f"{root}/snapshot", partition_by=["source_system"], version=version)


def load_customer_snapshots(spark: SparkSession, lines: DataFrame, root: str, newest_only: bool = False) -> dict[str, object]:
    """Load landing lines: quarantine first, then the snapshot of both systems in one write.

    With `newest_only` each customer is loaded from the newest extract that holds it.

    Returns the snapshot folder, the quarantine folder and the row count per
    system. A failure before the snapshot's `_SUCCESS` leaves the previous
    snapshot as the newest readable one.
    """
    version = store.new_version()
    qpath = store.write_version(landing.quarantine(lines), f"{root}/quarantine", version=version)
    spath = write_snapshot(landing.newest_extracts(lines) if newest_only else landing.loadable(lines), root, version=version)
    counts = {r["source_system"]: r["rows"] for r in snapshot_counts(spark.read.schema(SNAPSHOT_SCHEMA).parquet(spath)).collect()}
    return {"snapshot": spath, "quarantine": qpath, "rows": {s: counts.get(s, 0) for s in landing.SYSTEMS}}


def snapshot_counts(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("source_system").agg(F.count(F.lit(1)).alias("rows"))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot (both systems, tagged), columns in schema order."""
    cols = [c.split(" ")[0] for c in SNAPSHOT_SCHEMA.split(", ")]
    return store.read_latest(spark, f"{root}/snapshot", SNAPSHOT_SCHEMA).select(*cols)


def read_systems(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(A, B) of the newest snapshot; the filter on the partition column prunes folders."""
    snap = read_snapshot(spark, root)
    cols = [c.split(" ")[0] for c in CUSTOMER_SCHEMA.split(", ")]
    return (
        snap.where(F.col("source_system") == "A").select(*cols),
        snap.where(F.col("source_system") == "B").select(*cols),
    )
