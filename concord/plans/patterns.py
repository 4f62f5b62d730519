"""Jobs that look for the causes of mismatches, and their SQL statements (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import patterns
from concord.plans.customers import FIELD_MISMATCHES_SQL, PAIRABLE_ROWS_SQL
from concord.sources.tables import both_systems


def mismatch_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers whose fields disagree at three times the usual rate or more."""
    return patterns.mismatch_patterns(*both_systems(spark, base_dir))


_TRAITS_SQL = "{0}_city AS t1, lower(split_part({0}_email, '@', 2)) AS t2, {0}_status AS t3, strftime({0}_updated_at, '%Y-%m') AS t4"
# A group is a number with a bit for each trait, and the values of these traits; a rate is compared as a fraction.
_WITHIN = " AND ".join(f"(w.m & {1 << k} = 0 OR w.t{k + 1} IS NOT DISTINCT FROM g.t{k + 1})" for k in range(4))
_CHOSEN = ", ".join(f"CASE WHEN m & {1 << k} <> 0 THEN t{k + 1} END AS t{k + 1}" for k in range(4))
MISMATCH_PATTERNS_SQL = f"""
WITH p AS MATERIALIZED ({PAIRABLE_ROWS_SQL}),
s AS (SELECT 'A' AS side, customer_id, {_TRAITS_SQL.format('a')} FROM p UNION ALL SELECT 'B', customer_id, {_TRAITS_SQL.format('b')} FROM p),
every AS (SELECT side, m, {_CHOSEN}, customer_id FROM s CROSS JOIN range(16) r(m)),
n AS (SELECT side, m, t1, t2, t3, t4, count(*) AS customers FROM every GROUP BY ALL),
x AS (SELECT side, m, t1, t2, t3, t4, field, count(*) AS mismatches FROM every JOIN ({FIELD_MISMATCHES_SQL}) f USING (customer_id)
      GROUP BY ALL HAVING count(*) >= 10),
g AS MATERIALIZED (
  SELECT x.*, n.customers, x.mismatches / n.customers AS rate FROM x JOIN n ON n.side = x.side AND n.m = x.m
    AND n.t1 IS NOT DISTINCT FROM x.t1 AND n.t2 IS NOT DISTINCT FROM x.t2 AND n.t3 IS NOT DISTINCT FROM x.t3 AND n.t4 IS NOT DISTINCT FROM x.t4
)
SELECT g.side AS source_system, g.field,
       list_filter([CASE WHEN g.m & 1 <> 0 THEN 'city' END, CASE WHEN g.m & 2 <> 0 THEN 'email_domain' END,
                    CASE WHEN g.m & 4 <> 0 THEN 'status' END, CASE WHEN g.m & 8 <> 0 THEN 'updated_month' END], lambda v: v IS NOT NULL) AS traits,
       list_concat(CASE WHEN g.m & 1 <> 0 THEN [g.t1] ELSE [] END, CASE WHEN g.m & 2 <> 0 THEN [g.t2] ELSE [] END,
                   CASE WHEN g.m & 4 <> 0 THEN [g.t3] ELSE [] END, CASE WHEN g.m & 8 <> 0 THEN [g.t4] ELSE [] END) AS trait_values,
       g.customers, g.mismatches, g.rate / max(w.rate) FILTER (WHERE w.m = 0) AS lift
FROM g JOIN g w ON w.side = g.side AND w.field = g.field AND w.m & g.m = w.m AND w.m <> g.m AND {_WITHIN}
GROUP BY g.side, g.field, g.m, g.t1, g.t2, g.t3, g.t4, g.customers, g.mismatches, g.rate HAVING g.rate >= 3 * max(w.rate)
"""
