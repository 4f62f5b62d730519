"""Readers for the reconciliation tables, always with an explicit schema.

An explicit schema keeps types stable (ids stay BIGINT, times stay
TIMESTAMP_NTZ) whatever the files carry, and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_SCHEMA = (
    "id BIGINT, customer_id STRING, name STRING, email STRING, city STRING, "
    "status STRING, updated_at TIMESTAMP_NTZ"
)
BASE_CUSTOMER_SCHEMA = (
    "customer_id STRING, name STRING, email STRING, city STRING, status STRING, "
    "updated_at TIMESTAMP_NTZ"
)
LANDING_SCHEMA = (
    "record_no BIGINT, batch_id STRING, system STRING, customer_id STRING, name STRING, "
    "email STRING, city STRING, status STRING, updated_at STRING, received_at TIMESTAMP_NTZ"
)
UPDATES_SCHEMA = (
    "change_id BIGINT, system STRING, op STRING, customer_id STRING, name STRING, "
    "email STRING, city STRING, status STRING, updated_at TIMESTAMP_NTZ, "
    "event_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)
RUNS_SCHEMA = (
    "run_id BIGINT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, status STRING, "
    "system_a_record_count BIGINT, system_b_record_count BIGINT, issue_count BIGINT"
)
ISSUES_SCHEMA = (
    "issue_id BIGINT, run_id BIGINT, issue_type STRING, customer_id STRING, "
    "source_system STRING, field STRING, value_in_a STRING, value_in_b STRING, details STRING"
)
FAULT_PLAN_SCHEMA = (
    "fault_id BIGINT, issue_type STRING, customer_id STRING, source_system STRING, "
    "field STRING, value_in_a STRING, value_in_b STRING, record_count BIGINT, "
    "reason STRING, value STRING"
)
LABELS_SCHEMA = (
    "label_id BIGINT, a_id BIGINT, b_id BIGINT, same_customer BOOLEAN, labeled_at TIMESTAMP_NTZ"
)
DRIVER_CUSTOMER_SCHEMA = (
    "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
)
ORDERS_KEY_SCHEMA = "o_orderkey BIGINT"
LINEITEM_KEY_SCHEMA = "l_orderkey BIGINT, l_linenumber INT"

SCHEMAS = {
    "system_a_customers": CUSTOMER_SCHEMA,
    "system_b_customers": CUSTOMER_SCHEMA,
    "base_customers": BASE_CUSTOMER_SCHEMA,
    "customer_landing": LANDING_SCHEMA,
    "customer_updates": UPDATES_SCHEMA,
    "reconciliation_runs": RUNS_SCHEMA,
    "reconciliation_issues": ISSUES_SCHEMA,
    "fault_plan": FAULT_PLAN_SCHEMA,
    "steward_labels": LABELS_SCHEMA,
    "customer": DRIVER_CUSTOMER_SCHEMA,
    "orders": ORDERS_KEY_SCHEMA,
    "lineitem": LINEITEM_KEY_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with the table's declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def system_a(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "system_a_customers")


def system_b(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "system_b_customers")


def both_systems(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return system_a(spark, base_dir), system_b(spark, base_dir)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_id: int,
    upper_id: int,
    partitions: int,
) -> DataFrame:
    """Read a customer table from a database over JDBC, split into `partitions` ranges of its id.

    Each partition issues its own range query, so the read is parallel; the
    caller supplies the id bounds (for example from a MIN/MAX query).
    """
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=properties,
    ).select(*[c.split(" ")[0] for c in CUSTOMER_SCHEMA.split(", ")])
