"""Key-integrity checks for any table or pair of tables (numeric and composite keys).

Both are one aggregation: repeated parent keys in a child table collapse in
map-side partial aggregation instead of multiplying a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str], issue_type: str = "DUPLICATE") -> DataFrame:
    """Keys (all parts non-null) occurring more than once, with their row counts."""
    usable = F.lit(True)
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    return (
        df.select(*keys)
        .where(usable)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
        .select(F.lit(issue_type).alias("issue_type"), *keys, "record_count")
    )


def unmatched_keys(
    parent: DataFrame,
    parent_key: str,
    child: DataFrame,
    child_key: str,
    missing_in_child: str,
    missing_in_parent: str,
    key_name: str = "key",
) -> DataFrame:
    """Distinct non-null keys present in only one of two tables, tagged by the side lacking them."""
    p = parent.select(F.col(parent_key).alias(key_name), F.lit(True).alias("in_parent"), F.lit(False).alias("in_child"))
    c = child.select(F.col(child_key).alias(key_name), F.lit(False).alias("in_parent"), F.lit(True).alias("in_child"))
    per_key = (
        p.unionByName(c)
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.max("in_parent").alias("in_parent"), F.max("in_child").alias("in_child"))
    )
    issue = F.when(~F.col("in_child"), F.lit(missing_in_child)).when(~F.col("in_parent"), F.lit(missing_in_parent))
    return per_key.select(issue.alias("issue_type"), key_name).where(F.col("issue_type").isNotNull())
