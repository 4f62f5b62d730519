"""Data-quality profile jobs over the two customer systems and the line-item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import integrity, profile
from concord.operators.profile import UNICODE_SPACE_CLASS
from concord.plans.customers import (
    BOTH_SYSTEMS,
    FIELD_MISMATCHES_SQL,
    FIRST_FAILURE_SQL,
    KEY_COUNTS_SQL,
    MISSING_RECORDS_SQL,
    PAIRABLE_ROWS_SQL,
    USABLE,
)
from concord.functions.rules import EMAIL_PATTERN
from concord.sources.tables import both_systems, read_table

def noncanonical_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable keys not shaped 'CUST-' plus five or more digits, per system."""
    return profile.noncanonical_keys(*both_systems(spark, base_dir))


NONCANONICAL_KEYS_SQL = f"""
SELECT * FROM ({KEY_COUNTS_SQL}) k
WHERE NOT regexp_matches(customer_id, '\\ACUST-[0-9]{{5,}}\\z')
"""


def data_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scorecard row per system."""
    return profile.data_quality_scorecard(*both_systems(spark, base_dir))


DATA_QUALITY_SCORECARD_SQL = f"""
WITH t AS (SELECT source_system, customer_id, {FIRST_FAILURE_SQL} AS v FROM {BOTH_SYSTEMS} x),
k AS (SELECT source_system, customer_id, count(*) AS n FROM t WHERE {USABLE} GROUP BY ALL),
s AS (SELECT * FROM (VALUES ('A'), ('B')) v(source_system))
SELECT s.source_system,
  (SELECT count(*) FROM t WHERE t.source_system = s.source_system) AS rows,
  (SELECT count(*) FROM t WHERE t.source_system = s.source_system AND NOT ({USABLE})) AS unusable_key_rows,
  (SELECT count(*) FROM k WHERE k.source_system = s.source_system AND n > 1) AS duplicate_keys,
  (SELECT coalesce(sum(n), 0)::BIGINT FROM k WHERE k.source_system = s.source_system AND n > 1) AS rows_in_duplicates,
  (SELECT count(*) FROM t WHERE t.source_system = s.source_system AND v = 'email:missing_email') AS missing_email,
  (SELECT count(*) FROM t WHERE t.source_system = s.source_system AND v = 'email:malformed_email') AS malformed_email,
  (SELECT count(*) FROM t WHERE t.source_system = s.source_system AND v = 'status:invalid_status') AS invalid_status
FROM s
"""


def field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and blanks per field and system."""
    return profile.field_completeness(*both_systems(spark, base_dir))


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT s.source_system, '{f}' AS field, count(t.source_system) AS rows,
       count(t.source_system) FILTER (WHERE t.{f} IS NULL) AS nulls,
       count(t.source_system) FILTER (WHERE {blank}) AS blanks
FROM (VALUES ('A'), ('B')) s(source_system) LEFT JOIN {BOTH_SYSTEMS} t ON t.source_system = s.source_system
GROUP BY s.source_system"""
    for f, blank in [
        ("customer_id", "t.customer_id IS NOT NULL AND trim(t.customer_id, ' ') = ''"),
        ("name", "t.name IS NOT NULL AND trim(t.name, ' ') = ''"),
        ("email", "t.email IS NOT NULL AND trim(t.email, ' ') = ''"),
        ("city", "t.city IS NOT NULL AND trim(t.city, ' ') = ''"),
        ("status", "t.status IS NOT NULL AND trim(t.status, ' ') = ''"),
        ("updated_at", "false"),
    ]
)


def email_domain_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and invalid emails per email domain and system."""
    return profile.email_domain_profile(*both_systems(spark, base_dir))


EMAIL_DOMAIN_PROFILE_SQL = f"""
SELECT source_system,
       CASE WHEN contains(email, '@') THEN lower(string_split(email, '@')[-1]) END AS domain,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(trim(email, ' ') <> '' AND regexp_matches(email, '{EMAIL_PATTERN}'), false))
         AS invalid_emails
FROM {BOTH_SYSTEMS} t GROUP BY ALL
"""


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw status values counted in A and in B."""
    return profile.status_distribution(*both_systems(spark, base_dir))


STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) FILTER (WHERE source_system = 'A') AS rows_a,
       count(*) FILTER (WHERE source_system = 'B') AS rows_b
FROM {BOTH_SYSTEMS} t GROUP BY status
"""


def update_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparable pairs by update-time gap bucket and newer side."""
    return profile.update_lag_profile(*both_systems(spark, base_dir))


UPDATE_LAG_PROFILE_SQL = f"""
WITH p AS (SELECT a_updated_at AS ta, b_updated_at AS tb,
                  abs(epoch_us(a_updated_at) - epoch_us(b_updated_at)) AS d FROM ({PAIRABLE_ROWS_SQL}) x)
SELECT CASE WHEN ta IS NULL OR tb IS NULL THEN 'null' WHEN d = 0 THEN 'equal'
            WHEN d < 1000000 THEN '<1s' WHEN d < 60000000 THEN '<1m' WHEN d < 3600000000 THEN '<1h'
            WHEN d < 86400000000 THEN '<1d' WHEN d < 30 * 86400000000 THEN '<30d' ELSE '>=30d' END AS bucket,
       CASE WHEN ta > tb THEN 'A' WHEN tb > ta THEN 'B' END AS newer_side,
       count(*) AS pairs
FROM p GROUP BY ALL
"""


def mismatch_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differing fields per mismatching key and the side updated later."""
    return profile.mismatch_recency(*both_systems(spark, base_dir))


MISMATCH_RECENCY_SQL = f"""
WITH f AS (SELECT customer_id, list_sort(list(DISTINCT field)) AS fields FROM ({FIELD_MISMATCHES_SQL}) m GROUP BY customer_id),
p AS (SELECT customer_id, a_updated_at AS ta, b_updated_at AS tb FROM ({PAIRABLE_ROWS_SQL}) x)
SELECT f.customer_id, f.fields,
       CASE WHEN p.ta IS NULL OR p.tb IS NULL THEN NULL WHEN p.ta > p.tb THEN 'A' WHEN p.tb > p.ta THEN 'B' ELSE 'same' END
         AS newer_side
FROM f JOIN p USING (customer_id)
"""


def near_miss_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing keys on opposite sides that differ only by case, white space or zero padding."""
    return profile.near_miss_keys(*both_systems(spark, base_dir))


_TRIMMED = f"upper(regexp_replace(customer_id, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'))"
_FORM = (
    f"CASE WHEN regexp_matches({_TRIMMED}, '^CUST-[0-9]+$') "
    f"THEN 'CUST-' || regexp_replace(substr({_TRIMMED}, 6), '^0+([0-9])', '\\1') ELSE {_TRIMMED} END"
)
NEAR_MISS_KEYS_SQL = f"""
WITH m AS (SELECT issue_type, customer_id, {_FORM} AS form FROM ({MISSING_RECORDS_SQL}) x)
SELECT a.customer_id AS key_in_a, b.customer_id AS key_in_b
FROM m a JOIN m b ON a.form = b.form
WHERE a.issue_type = 'MISSING_IN_B' AND b.issue_type = 'MISSING_IN_A'
"""


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated keys with their number of distinct versions."""
    return profile.duplicate_conflicts(*both_systems(spark, base_dir))


DUPLICATE_CONFLICTS_SQL = f"""
WITH v AS (SELECT source_system, customer_id, name, email, city, status, updated_at, count(*) AS copies
           FROM {BOTH_SYSTEMS} t WHERE {USABLE} GROUP BY ALL)
SELECT source_system, customer_id, sum(copies)::BIGINT AS record_count, count(*) AS versions
FROM v GROUP BY source_system, customer_id HAVING sum(copies) > 1
"""


def top_repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most repeated usable keys per system."""
    return profile.top_repeated_keys(*both_systems(spark, base_dir))


TOP_REPEATED_KEYS_SQL = f"""
SELECT source_system, rank::INTEGER AS rank, customer_id, record_count FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system ORDER BY record_count DESC, customer_id) AS rank
  FROM ({KEY_COUNTS_SQL}) k
) r WHERE rank <= 10
"""


def key_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable keys counted by capped row counts in A and B."""
    return profile.key_outcome_summary(*both_systems(spark, base_dir))


KEY_OUTCOME_SUMMARY_SQL = f"""
SELECT least(na, 2)::INTEGER AS rows_in_a, least(nb, 2)::INTEGER AS rows_in_b, count(*) AS keys FROM (
  SELECT customer_id, count(*) FILTER (WHERE source_system = 'A') AS na,
         count(*) FILTER (WHERE source_system = 'B') AS nb
  FROM {BOTH_SYSTEMS} t WHERE {USABLE} GROUP BY customer_id
) g GROUP BY ALL
"""


def cosmetic_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mismatches that vanish under NFC, Unicode trimming and lower-casing."""
    return profile.cosmetic_mismatches(*both_systems(spark, base_dir))


def _fold_sql(c: str) -> str:
    return f"lower(regexp_replace(nfc_normalize({c}), '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'))"


COSMETIC_MISMATCHES_SQL = f"""
SELECT customer_id, field, value_in_a, value_in_b FROM ({FIELD_MISMATCHES_SQL}) m
WHERE field IN ('name', 'email', 'city', 'status') AND value_in_a IS NOT NULL AND value_in_b IS NOT NULL
  AND {_fold_sql('value_in_a')} = {_fold_sql('value_in_b')}
"""


def lineitem_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) keys occurring more than once."""
    return integrity.repeated_keys(read_table(spark, base_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT 'DUPLICATE' AS issue_type, l_orderkey, l_linenumber, count(*) AS record_count
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""


def orders_lineitem_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without line items and line-item order keys without an order."""
    return integrity.unmatched_keys(
        read_table(spark, base_dir, "orders"),
        "o_orderkey",
        read_table(spark, base_dir, "lineitem"),
        "l_orderkey",
        missing_in_child="MISSING_IN_LINEITEM",
        missing_in_parent="MISSING_IN_ORDERS",
        key_name="order_key",
    )


ORDERS_LINEITEM_MISSING_SQL = """
SELECT DISTINCT 'MISSING_IN_LINEITEM' AS issue_type, o_orderkey AS order_key FROM orders
WHERE o_orderkey IS NOT NULL AND o_orderkey NOT IN (SELECT l_orderkey FROM lineitem WHERE l_orderkey IS NOT NULL)
UNION ALL
SELECT DISTINCT 'MISSING_IN_ORDERS', l_orderkey FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)
"""


def field_drift_by_source_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field mismatch rates of comparable pairs by how far apart the two update times are."""
    return profile.field_drift_by_source_lag(*both_systems(spark, base_dir))


_LAG_BUCKET_SQL = """CASE WHEN a_updated_at IS NULL OR b_updated_at IS NULL THEN 'null'
            WHEN d = 0 THEN 'equal' WHEN d < 1000000 THEN '<1s' WHEN d < 60000000 THEN '<1m'
            WHEN d < 3600000000 THEN '<1h' WHEN d < 86400000000 THEN '<1d'
            WHEN d < 30 * 86400000000 THEN '<30d' ELSE '>=30d' END"""

FIELD_DRIFT_BY_SOURCE_LAG_SQL = f"""
WITH p AS (SELECT *, abs(epoch_us(a_updated_at) - epoch_us(b_updated_at)) AS d FROM ({PAIRABLE_ROWS_SQL}) x),
f AS (
  SELECT {_LAG_BUCKET_SQL} AS bucket, 'name' AS field, (a_name IS DISTINCT FROM b_name)::INT AS differs FROM p
  UNION ALL SELECT {_LAG_BUCKET_SQL}, 'email', (a_email IS DISTINCT FROM b_email)::INT FROM p
  UNION ALL SELECT {_LAG_BUCKET_SQL}, 'city', (a_city IS DISTINCT FROM b_city)::INT FROM p
  UNION ALL SELECT {_LAG_BUCKET_SQL}, 'status', (a_status IS DISTINCT FROM b_status)::INT FROM p
)
SELECT bucket, field, count(*) AS pairs, sum(differs)::BIGINT AS mismatches,
       (sum(differs) / count(*))::DOUBLE AS mismatch_rate
FROM f GROUP BY bucket, field
"""
