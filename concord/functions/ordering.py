"""Distributed global ordering helpers.

A window without PARTITION BY sends every row to one task. These helpers give
each row its position in a total order without that: range-partition, sort
within partitions, and add per-partition offsets computed from a table with
one row per partition (a size bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.session import shared_dir

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str | Column] = (), name: str = "seq") -> DataFrame:
    """Add `name`, the 0-based position of each row in the given total order.

    The order must be total (end with a unique column) for positions to be
    deterministic. Without an order rows are numbered where they lie: nothing is
    sorted or moved. The rows are checkpointed to the shared folder so both uses
    below read identical partitions, even after an executor is lost.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    tagged = ranged.withColumn("_row_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window and the broadcast are bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local)
        .drop("_part", "_offset", "_row_tag")
    )


def with_previous(df: DataFrame, order: Sequence[str | Column], id_col: str, prev_name: str) -> DataFrame:
    """Pair each row's `id_col` with the `id_col` of the row before it in the order (null for the first)."""
    seq = number_rows(df.select(id_col, *[c for c in order if isinstance(c, str) and c != id_col]), order)
    prev = seq.select((F.col("seq") + 1).alias("seq"), F.col(id_col).alias(prev_name))
    return seq.join(prev, "seq", "left").select(id_col, prev_name)
