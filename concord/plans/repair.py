"""Jobs that bring both systems back together, and their SQL statements (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import repair
from concord.plans.customers import BOTH_SYSTEMS, USABLE, valid_row_sql
from concord.plans.profiles import NEAR_MISS_KEYS_SQL
from concord.sources.tables import both_systems, read_table


def repair_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes that make both systems agree on the newer record of each customer."""
    return repair.repair_changes(*both_systems(spark, base_dir))


REPAIR_CHANGES_SQL = f"""
WITH near AS (SELECT * FROM ({NEAR_MISS_KEYS_SQL}) n),
fit AS (
  SELECT customer_id FROM {BOTH_SYSTEMS} t WHERE {USABLE} GROUP BY customer_id HAVING bool_and(coalesce({valid_row_sql('t')}, false))
),
v AS (
  SELECT source_system, customer_id, name, email, city, status, updated_at, count(*) AS copies
  FROM {BOTH_SYSTEMS} t WHERE customer_id IN (SELECT customer_id FROM fit)
    AND customer_id NOT IN (SELECT key_in_a FROM near UNION ALL SELECT key_in_b FROM near)
  GROUP BY ALL
),
one AS (SELECT * FROM v WHERE customer_id NOT IN (SELECT customer_id FROM v GROUP BY source_system, customer_id HAVING count(*) > 1)),
target AS (
  SELECT x.customer_id, x.name, x.email, x.city, x.status, x.updated_at
  FROM one x LEFT JOIN one y ON y.customer_id = x.customer_id AND y.source_system <> x.source_system
  WHERE y.customer_id IS NULL OR x.updated_at > y.updated_at OR (
    x.source_system = 'A' AND x.name IS NOT DISTINCT FROM y.name AND x.email = y.email AND x.city IS NOT DISTINCT FROM y.city
    AND x.status = y.status AND x.updated_at IS NOT DISTINCT FROM y.updated_at)
)
SELECT w.system, 'UPSERT' AS op, t.* FROM target t CROSS JOIN (VALUES ('A'), ('B')) w(system)
WHERE NOT EXISTS (
  SELECT 1 FROM one x WHERE x.source_system = w.system AND x.customer_id = t.customer_id AND x.copies = 1
    AND x.name IS NOT DISTINCT FROM t.name AND x.email = t.email AND x.city IS NOT DISTINCT FROM t.city
    AND x.status = t.status AND x.updated_at IS NOT DISTINCT FROM t.updated_at)
"""


def three_way_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which system changed each customer since both started from the baseline, and where they conflict."""
    return repair.three_way_diff(read_table(spark, base_dir, "base_customers"), *both_systems(spark, base_dir))


def _field_sql(field: str) -> str:
    return f"""
SELECT k.customer_id, '{field}' AS field, o.{field}::VARCHAR AS base_value, a.{field}::VARCHAR AS value_in_a, b.{field}::VARCHAR AS value_in_b,
       CASE WHEN b.{field} IS NOT DISTINCT FROM o.{field} THEN 'A' WHEN a.{field} IS NOT DISTINCT FROM o.{field} THEN 'B'
            WHEN a.{field} IS NOT DISTINCT FROM b.{field} THEN 'same' ELSE 'conflict' END AS outcome
FROM k JOIN base_customers o USING (customer_id) JOIN system_a_customers a USING (customer_id) JOIN system_b_customers b USING (customer_id)
WHERE a.{field} IS DISTINCT FROM o.{field} OR b.{field} IS DISTINCT FROM o.{field}"""


_FIELDS = ("name", "email", "city", "status", "updated_at")


def _differs_sql(alias: str) -> str:
    return "(" + " OR ".join(f"{alias}.{f} IS DISTINCT FROM o.{f}" for f in _FIELDS) + ")"


THREE_WAY_DIFF_SQL = f"""
WITH k AS (
  SELECT customer_id FROM base_customers WHERE {USABLE}
    AND customer_id NOT IN (SELECT customer_id FROM {BOTH_SYSTEMS} t WHERE {USABLE} GROUP BY source_system, customer_id HAVING count(*) > 1)
  GROUP BY customer_id HAVING count(*) = 1
)
{" UNION ALL ".join(_field_sql(f) for f in _FIELDS)}
UNION ALL
SELECT k.customer_id, NULL, NULL, NULL, NULL,
       CASE WHEN a.customer_id IS NULL AND b.customer_id IS NULL THEN 'same'
            WHEN a.customer_id IS NULL THEN CASE WHEN {_differs_sql('b')} THEN 'conflict' ELSE 'A' END
            ELSE CASE WHEN {_differs_sql('a')} THEN 'conflict' ELSE 'B' END END
FROM k JOIN base_customers o USING (customer_id)
  LEFT JOIN system_a_customers a ON a.customer_id = k.customer_id LEFT JOIN system_b_customers b ON b.customer_id = k.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL
"""
