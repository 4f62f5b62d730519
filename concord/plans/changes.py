"""Jobs over the change feed (customer_updates) and the snapshots it updates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from concord.operators import changes, timeline
from concord.plans.customers import FIRST_FAILURE_SQL, RECONCILE_CUSTOMERS_SQL
from concord.sources.tables import both_systems, read_table

# The moment snapshot_as_of rebuilds the systems at.
AS_OF = datetime.datetime(2026, 8, 15, 0, 0, 0)


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_updates")


DEDUP_SQL = "SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY change_id) = 1"


def change_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per change."""
    return changes.dedup_changes(_feed(spark, base_dir))


CHANGE_FEED_DEDUP_SQL = DEDUP_SQL


def late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that arrived more than a day after they happened."""
    return changes.late_changes(_feed(spark, base_dir))


LATE_CHANGES_SQL = f"""
SELECT change_id, system, customer_id, event_time, ingested_at,
       ((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0)::DOUBLE AS lateness_seconds
FROM ({DEDUP_SQL}) c WHERE epoch_us(ingested_at) - epoch_us(event_time) > 86400000000
"""


def invalid_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that cannot apply or would write a record breaking a rule."""
    return changes.invalid_changes(_feed(spark, base_dir))


INVALID_CHANGES_SQL = f"""
SELECT change_id, system, customer_id, reason FROM (
  SELECT *, CASE WHEN op IS NULL OR op NOT IN ('UPSERT', 'DELETE') THEN 'unknown_op'
                 WHEN system IS NULL OR system NOT IN ('A', 'B') THEN 'unknown_system'
                 WHEN op = 'UPSERT' THEN split_part({FIRST_FAILURE_SQL}, ':', 2) END AS reason
  FROM ({DEDUP_SQL}) c
) x WHERE reason IS NOT NULL AND reason <> ''
"""


def hot_change_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most changed keys per system."""
    return changes.hot_change_keys(_feed(spark, base_dir))


HOT_CHANGE_KEYS_SQL = f"""
SELECT system, rank::INTEGER AS rank, customer_id, changes FROM (
  SELECT system, customer_id, count(*) AS changes,
         row_number() OVER (PARTITION BY system ORDER BY count(*) DESC, customer_id) AS rank
  FROM ({DEDUP_SQL}) c GROUP BY system, customer_id
) r WHERE rank <= 10
"""


def apply_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both snapshots after merging the whole feed."""
    a, b = both_systems(spark, base_dir)
    return changes.apply_changes(a, b, _feed(spark, base_dir))


def snapshot_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both snapshots as they stood at AS_OF."""
    a, b = both_systems(spark, base_dir)
    return changes.apply_changes(a, b, _feed(spark, base_dir), as_of=AS_OF)


def incremental_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the keys the feed touched, after the feed is applied."""
    a, b = both_systems(spark, base_dir)
    return changes.incremental_reconcile(a, b, _feed(spark, base_dir))


def merged_snapshot_sql(condition: str = "true") -> str:
    """CTEs `ok` (applied changes), `w` (winners) and `merged` (tagged result rows)."""
    return f"""
ok AS (SELECT * FROM ({DEDUP_SQL}) c WHERE op IN ('UPSERT', 'DELETE') AND system IN ('A', 'B') AND {condition}),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY system, customer_id
                                                   ORDER BY event_time DESC, change_id DESC) = 1),
snap AS (SELECT 'A' AS source_system, * FROM system_a_customers UNION ALL SELECT 'B', * FROM system_b_customers),
merged AS (
  SELECT s.* FROM snap s
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.system = s.source_system AND w.customer_id = s.customer_id)
  UNION ALL
  SELECT system, -1 - change_id, customer_id, name, email, city, status, updated_at FROM w WHERE op = 'UPSERT'
)"""


APPLY_CHANGE_FEED_SQL = f"WITH {merged_snapshot_sql()} SELECT * FROM merged"

SNAPSHOT_AS_OF_SQL = (
    f"WITH {merged_snapshot_sql(f'event_time <= TIMESTAMP {AS_OF.isoformat(sep=' ')!r}')} SELECT * FROM merged"
)

INCREMENTAL_RECONCILE_SQL = f"""
WITH {merged_snapshot_sql()},
sa AS (SELECT * EXCLUDE (source_system) FROM merged WHERE source_system = 'A'),
sb AS (SELECT * EXCLUDE (source_system) FROM merged WHERE source_system = 'B')
SELECT * FROM ({RECONCILE_CUSTOMERS_SQL.replace('system_a_customers', 'sa').replace('system_b_customers', 'sb')}) r
WHERE customer_id IN (SELECT customer_id FROM ok)
"""


def finding_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each finding held while the feed was applied."""
    a, b = both_systems(spark, base_dir)
    return timeline.finding_periods(a, b, _feed(spark, base_dir))


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer record with the time it was valid."""
    a, b = both_systems(spark, base_dir)
    return timeline.customer_history(a, b, _feed(spark, base_dir))


CUSTOMER_HISTORY_SQL = f"""
WITH {merged_snapshot_sql()},
e AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY system, customer_id, event_time ORDER BY change_id DESC) = 1)
SELECT source_system, customer_id, name, email, city, status, updated_at, NULL::TIMESTAMP AS valid_from,
       (SELECT min(event_time) FROM e WHERE e.system = snap.source_system AND e.customer_id = snap.customer_id) AS valid_to
FROM snap
UNION ALL
SELECT system, customer_id, name, email, city, status, updated_at, event_time, ended FROM (
  SELECT *, lead(event_time) OVER (PARTITION BY system, customer_id ORDER BY event_time) AS ended FROM e
) x WHERE op = 'UPSERT'
"""
