"""Position of each row within its group, by a unique ordering number, without one task per group.

A window partitioned by the group key alone would put a hot group in a
single task. Rows are split into blocks of at most `block` consecutive
ordering values; each (group, block) is numbered by a bounded window, and
the block's offset is the running count of the group's earlier blocks,
computed over the small table of per-block counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_within_group(df: DataFrame, key: str, order: str, name: str = "position",
                          block: int = 1 << 16, start: DataFrame | None = None) -> DataFrame:
    """Adds `name`: 1-based rank of the row within its `key` by `order` (unique, integral).

    `start` (key, start), one row per key, holds numbers to go on from. It is joined to the blocks, which are fewer than the rows.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    counts = b.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if start is not None:
        offsets = offsets.join(start, key, "left").select(key, "_blk", (F.col("_off") + F.coalesce("start", F.lit(0))).alias("_off"))
    inner = Window.partitionBy(key, "_blk").orderBy(order)
    return (b.withColumn("_r", F.row_number().over(inner))
            .join(offsets, [key, "_blk"])
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_blk", "_r", "_off"))
