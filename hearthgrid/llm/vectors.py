"""Whole-number vectors, on which sums and comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole(vector: str | Column, scale: int = SCALE) -> Column:
    """Each component times `scale`, rounded down; null for a vector that is null or has a component that is null or not finite."""
    v = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(v, lambda x: F.floor(scale * x)))


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, v) of the rows whose vector is usable."""
    return vectors.select("vec_id", "label", whole(vector).alias("v")).where(F.col("v").isNotNull())
