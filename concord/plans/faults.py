"""Fault-injection jobs over a clean baseline (base_customers) and a fault plan (fault_plan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import faults
from concord.plans.customers import RECONCILE_CUSTOMERS_SQL
from concord.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "base_customers"), read_table(spark, base_dir, "fault_plan")


def require_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan targets absent from the baseline; planting fails when any is returned."""
    return faults.require_keys(*_inputs(spark, base_dir))


REQUIRE_KEYS_SQL = """
SELECT fault_id, customer_id FROM fault_plan p
WHERE NOT EXISTS (SELECT 1 FROM base_customers b WHERE b.customer_id = p.customer_id)
"""


def plan_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys targeted by more than one fault."""
    return faults.plan_conflicts(read_table(spark, base_dir, "fault_plan"))


PLAN_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS faults, list(fault_id ORDER BY fault_id) AS fault_ids
FROM fault_plan GROUP BY customer_id HAVING count(*) > 1
"""


def drop_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """System A without the keys the plan marks MISSING_IN_A."""
    return faults.drop_keys(read_table(spark, base_dir, "system_a_customers"), read_table(spark, base_dir, "fault_plan"))


DROP_KEYS_SQL = """
SELECT * FROM system_a_customers a
WHERE NOT EXISTS (SELECT 1 FROM fault_plan p WHERE p.issue_type = 'MISSING_IN_A' AND p.customer_id = a.customer_id)
"""


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline plus the copies that DUPLICATE faults on side A ask for."""
    return faults.duplicate_rows(*_inputs(spark, base_dir))


DUPLICATE_ROWS_SQL = """
WITH extra AS (SELECT customer_id, sum(record_count - 1) AS n FROM fault_plan
               WHERE issue_type = 'DUPLICATE' AND source_system = 'A' GROUP BY customer_id)
SELECT customer_id, name, email, city, status, updated_at FROM base_customers
UNION ALL
SELECT b.customer_id, b.name, b.email, b.city, b.status, b.updated_at
FROM base_customers b JOIN extra e USING (customer_id), range(greatest(coalesce(e.n, 0), 0)::BIGINT) r
"""


def set_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline with INVALID_RECORD values of side A planted."""
    return faults.set_field(*_inputs(spark, base_dir))


def _patch_sql(col: str, cast: str = "") -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.customer_id = b.customer_id AND w.field = '{col}') "
        f"THEN (SELECT w.value{cast} FROM w WHERE w.customer_id = b.customer_id AND w.field = '{col}') ELSE b.{col} END AS {col}"
    )


SET_FIELD_SQL = f"""
WITH w AS (SELECT customer_id, field, arg_max(value, fault_id) AS value FROM fault_plan
           WHERE issue_type = 'INVALID_RECORD' AND source_system = 'A' GROUP BY customer_id, field)
SELECT {_patch_sql('customer_id')}, {_patch_sql('name')}, {_patch_sql('email')}, {_patch_sql('city')},
       {_patch_sql('status')}, {_patch_sql('updated_at', '::TIMESTAMP')}
FROM base_customers b
"""


def fault_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan rows that are actually planted."""
    return faults.fault_manifest(*_inputs(spark, base_dir))


APPLIED_SQL = """
SELECT p.* FROM fault_plan p
WHERE (SELECT count(*) FROM fault_plan q WHERE q.customer_id = p.customer_id) = 1
  AND (SELECT count(*) FROM base_customers b WHERE b.customer_id = p.customer_id) = 1
"""

FAULT_MANIFEST_SQL = f"""
SELECT issue_type, customer_id, source_system, field, value_in_a, value_in_b, record_count, reason, value
FROM ({APPLIED_SQL}) a
"""


def inject_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The planted systems A and B, stacked with a source_system tag."""
    return faults.planted_systems(*_inputs(spark, base_dir))


def _planted_row(value: str) -> str:
    cols = []
    for c in ("customer_id", "name", "email", "city", "status"):
        cols.append(f"CASE WHEN f = '{c}' THEN {value} ELSE {c} END AS {c}")
    cols.append(f"CASE WHEN f = 'updated_at' THEN TRY_CAST({value} AS TIMESTAMP) ELSE updated_at END AS updated_at")
    return ", ".join(cols)


def _planted_side(side: str) -> str:
    other_missing = "MISSING_IN_A" if side == "A" else "MISSING_IN_B"
    mismatch_value = "va" if side == "A" else "vb"
    return f"""
  SELECT customer_id, name, email, city, status, updated_at FROM j
  WHERE NOT coalesce(t = '{other_missing}' OR (t = 'DUPLICATE' AND s = '{side}') OR t = 'FIELD_MISMATCH'
                     OR (t = 'INVALID_RECORD' AND s = '{side}'), false)
  UNION ALL SELECT customer_id, name, email, city, status, updated_at FROM j, range(coalesce(rc, 1)) r
  WHERE t = 'DUPLICATE' AND s = '{side}'
  UNION ALL SELECT {_planted_row(mismatch_value)} FROM j WHERE t = 'FIELD_MISMATCH'
  UNION ALL SELECT {_planted_row('v')} FROM j WHERE t = 'INVALID_RECORD' AND s = '{side}'"""


PLANTED_SYSTEMS_SQL = f"""
WITH applied AS ({APPLIED_SQL}),
j AS (SELECT b.*, a.issue_type AS t, a.source_system AS s, a.field AS f, a.value_in_a AS va,
             a.value_in_b AS vb, a.record_count AS rc, a.value AS v
      FROM base_customers b LEFT JOIN applied a USING (customer_id)),
system_a_customers AS (SELECT NULL::BIGINT AS id, * FROM ({_planted_side('A')}) pa),
system_b_customers AS (SELECT NULL::BIGINT AS id, * FROM ({_planted_side('B')}) pb)
"""

INJECT_FAULTS_SQL = PLANTED_SYSTEMS_SQL + """
SELECT 'A' AS source_system, * EXCLUDE (id) FROM system_a_customers
UNION ALL SELECT 'B', * EXCLUDE (id) FROM system_b_customers
"""


def verify_fault_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planted faults the checks missed and findings that were not planted."""
    return faults.verify_fault_detection(*_inputs(spark, base_dir))


_EXPECTED_SQL = f"""
SELECT issue_type, customer_id,
  CASE WHEN issue_type IN ('DUPLICATE', 'INVALID_RECORD') THEN source_system END AS source_system,
  CASE WHEN issue_type IN ('FIELD_MISMATCH', 'INVALID_RECORD') THEN field END AS field,
  CASE WHEN issue_type = 'FIELD_MISMATCH' THEN
    CASE WHEN field = 'updated_at' THEN TRY_CAST(value_in_a AS TIMESTAMP)::VARCHAR ELSE value_in_a END END AS value_in_a,
  CASE WHEN issue_type = 'FIELD_MISMATCH' THEN
    CASE WHEN field = 'updated_at' THEN TRY_CAST(value_in_b AS TIMESTAMP)::VARCHAR ELSE value_in_b END END AS value_in_b,
  CASE WHEN issue_type = 'DUPLICATE' THEN 'record_count=' || record_count::VARCHAR
       WHEN issue_type = 'INVALID_RECORD' THEN reason END AS details
FROM ({APPLIED_SQL}) a
"""

VERIFY_FAULT_DETECTION_SQL = PLANTED_SYSTEMS_SQL + f""",
e AS ({_EXPECTED_SQL}),
fnd AS ({RECONCILE_CUSTOMERS_SQL}),
c AS (
  SELECT issue_type, customer_id, source_system, field, value_in_a, value_in_b, details,
         sum(ne) AS ne, sum(nf) AS nf
  FROM (SELECT *, 1 AS ne, 0 AS nf FROM e UNION ALL SELECT *, 0, 1 FROM fnd) x
  GROUP BY ALL
)
SELECT CASE WHEN ne > nf THEN 'missed' ELSE 'unexpected' END AS outcome,
       issue_type, customer_id, source_system, field, value_in_a, value_in_b, details
FROM c, range(abs(ne - nf)::BIGINT) r WHERE ne <> nf
"""
