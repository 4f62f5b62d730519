"""Approximate jobs for quick answers on very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concord.operators import approx
from concord.sources.tables import both_systems, read_table


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct usable keys in A, B and either."""
    return approx.approx_distinct_keys(*both_systems(spark, base_dir))


def approx_heavy_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys holding about 1% or more of a system's rows, with estimated counts."""
    return approx.approx_heavy_keys(*both_systems(spark, base_dir))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 ingestion lag per system."""
    return approx.approx_lag_quantiles(read_table(spark, base_dir, "customer_updates"))


def approx_missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing keys found through key fingerprints (no false findings)."""
    return approx.approx_missing_keys(*both_systems(spark, base_dir))


def sampled_field_mismatch_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-field mismatch rates from a 10% key sample, with 95% Wilson intervals."""
    return approx.sampled_field_mismatch_rate(*both_systems(spark, base_dir))
