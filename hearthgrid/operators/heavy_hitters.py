"""Approximate heavy hitters from mergeable frequent-item sketches.

Spark's `approx_top_k` keeps one sketch of bounded size per task and merges them, so the
shuffle doesn't grow with the number of distinct keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def heavy_hitters(df: DataFrame, key: str, error: float) -> DataFrame:
    """(key, approx_count) of all keys with more than error x n rows, and some others; counts are within error x n."""
    most = math.ceil(1 / error)
    tracked = math.ceil(3.5 / error)  # the sketch's error is at most 3.5 / its size
    return (df.where(df[key].isNotNull()).selectExpr(f"inline(approx_top_k(`{key}`, {most}, {tracked}))")
            .selectExpr(f"item AS `{key}`", "count AS approx_count"))
