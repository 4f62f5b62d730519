"""Jobs over the landing zone of raw extract lines (customer_landing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators.detect import ISSUE_COLUMNS
from concord.plans import runs
from concord.plans.customers import RECONCILE_CUSTOMERS_SQL, USABLE
from concord.session import scratch_path
from concord.sources import history_store, landing
from concord.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_landing")


def load_customer_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed snapshot rows of every loadable line (the rows a load writes)."""
    return landing.loadable(_lines(spark, base_dir))


def landing_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot be loaded, with the first reason."""
    return landing.quarantine(_lines(spark, base_dir))


def landing_duplicate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches delivered more than once."""
    return landing.duplicate_batches(_lines(spark, base_dir))


_TIME_OK = (
    f"regexp_matches(updated_at, '{landing.UPDATED_AT_PATTERN}') "
    "AND TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL"
)
_REASON = "CASE WHEN system IS NULL OR system NOT IN ('A', 'B') THEN 'unknown_system' " + " ".join(
    f"WHEN length(rtrim({c}, ' ')) > {n} THEN 'too_long_{c}'" for c, n in landing.LENGTH_LIMITS
) + f" WHEN updated_at IS NOT NULL AND updated_at <> '' AND NOT ({_TIME_OK}) THEN 'bad_updated_at' END"

CHECKED_LINES_SQL = f"""
SELECT *, {_REASON} AS reason FROM (
  SELECT * FROM customer_landing QUALIFY row_number() OVER (PARTITION BY record_no) = 1
) l
"""

LANDING_QUARANTINE_SQL = f"SELECT record_no, batch_id, reason FROM ({CHECKED_LINES_SQL}) j WHERE reason IS NOT NULL"

LOAD_CUSTOMER_SNAPSHOTS_SQL = f"""
SELECT record_no, system AS source_system, record_no AS id,
  {", ".join(f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) ELSE {c} END AS {c}" for c, n in landing.LENGTH_LIMITS)},
  CASE WHEN {_TIME_OK} THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at
FROM ({CHECKED_LINES_SQL}) j WHERE reason IS NULL
"""

LANDING_DUPLICATE_BATCHES_SQL = """
SELECT batch_id, count(*) AS lines, max(copies) AS deliveries FROM (
  SELECT batch_id, record_no, count(*) AS copies FROM customer_landing GROUP BY batch_id, record_no
) x GROUP BY batch_id HAVING max(copies) > 1
"""


def landing_batch_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract batch: lines, loaded, rejected by reason family, and deliveries."""
    return landing.batch_quality(_lines(spark, base_dir))


LANDING_BATCH_QUALITY_SQL = f"""
WITH j AS ({CHECKED_LINES_SQL}),
d AS (SELECT batch_id, max(copies) AS deliveries FROM (
        SELECT batch_id, record_no, count(*) AS copies FROM customer_landing GROUP BY ALL) x GROUP BY batch_id)
SELECT j.batch_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'unknown_system') AS unknown_system,
       count(*) FILTER (WHERE starts_with(reason, 'too_long_')) AS too_long,
       count(*) FILTER (WHERE reason = 'bad_updated_at') AS bad_updated_at,
       any_value(d.deliveries) AS deliveries
FROM j JOIN d USING (batch_id) GROUP BY j.batch_id
"""


def reconcile_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored findings of a run over the newest extracts of both systems."""
    root = scratch_path(spark, "extracts")
    runs.reconcile_extracts(spark, _lines(spark, base_dir), f"{root}/snapshots", f"{root}/history")
    return history_store.read_issues(spark, f"{root}/history").select(*ISSUE_COLUMNS)


RECONCILE_EXTRACTS_SQL = f"""
WITH l AS (
  SELECT j.*, r.received_at, r.batch_id FROM ({LOAD_CUSTOMER_SNAPSHOTS_SQL}) j
  JOIN (SELECT DISTINCT record_no, received_at, batch_id FROM customer_landing) r USING (record_no)
),
kept AS (
  SELECT * EXCLUDE (record_no, received_at, batch_id) FROM l
  QUALIFY NOT ({USABLE}) OR rank() OVER (PARTITION BY source_system, customer_id ORDER BY received_at DESC, batch_id DESC) = 1
),
sa AS (SELECT * EXCLUDE (source_system) FROM kept WHERE source_system = 'A'),
sb AS (SELECT * EXCLUDE (source_system) FROM kept WHERE source_system = 'B')
SELECT * FROM ({RECONCILE_CUSTOMERS_SQL.replace('system_a_customers', 'sa').replace('system_b_customers', 'sb')}) r
"""
