"""Key resolution of raw tables: exact repeats count once, conflicting keys load nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_keys(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per non-null key: its single distinct row, and whether the key conflicts.

    A key conflicts when its rows differ in any of `columns` (nulls compare
    equal). The result has the key columns, `conflict` (boolean) and the
    columns of the key's smallest row. Rows move once, by the first key column
    alone, and are sorted only after that, so large input files don't spill.
    The result stays dealt by that column: a join with the parent table on it
    moves no row again.
    """
    row = F.struct(*[F.col(c) for c in columns])
    g = (df.where(_all_not_null(keys)).select(*keys, *[c for c in columns if c not in keys]).repartition(keys[0])
         .groupBy(*keys)
         .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return g.select(*keys, (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"),
                    *[F.col("_lo")[c].alias(c) for c in columns])


def resolve_in_place(df: DataFrame, keys: list[str], columns: list[str], parents: DataFrame | None = None) -> DataFrame:
    """`resolve_keys` for large tables: of most rows only the key moves.

    Whole rows move, to be compared, where a key seems to recur or to lack its parent. `parents` holds each value
    of the first key column at most once; with it the result also has `has_parent`: true, or null if the value isn't there.
    """
    rows = df.where(_all_not_null(keys)).select(*keys, *[c for c in columns if c not in keys])
    found = rows.select(*keys).repartition(keys[0]).groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias("_open"))
    if parents is not None:
        parents = parents.select(keys[0], F.lit(True).alias("has_parent"))
        found = found.join(parents, keys[0], "left").withColumn("_open", F.col("_open") | F.col("has_parent").isNull())
    some, others = split_by_keys(rows, found.where("_open").select(*keys), keys)
    some, others = resolve_keys(some, keys, columns), others.select(*keys, F.lit(False).alias("conflict"), *columns)
    if parents is not None:
        some, others = some.join(parents, keys[0], "left"), others.withColumn("has_parent", F.lit(True))
    return others.unionByName(some)


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def any_null(keys: list[str]) -> Column:
    return ~_all_not_null(keys)


#: Bits of the filter for keys, and bits that one bitmap of Spark's bitmap functions holds.
FILTER_BITS, _BITMAP = 1 << 27, 1 << 15


def with_likely_keys(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of `df` whose key may be in `wanted`: all that are, and few others unless `wanted` is very large.

    Each wanted key sets one bit of at most 16 MB, which are broadcast. A join with a small share of a large
    table's keys then moves that share and not the table. Let an inner or outer join follow: Spark would put
    a semi- or anti-join before this step, where it moves the whole table.
    """
    return _marked(df, wanted, keys, "inner").where("_likely").drop("_likely")


def split_by_keys(df: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """`with_likely_keys`, and all other rows of `df`, whose keys are surely not in `wanted`. No row moves."""
    return with_likely_keys(df, wanted, keys), _marked(df, wanted, keys, "left").where("NOT _likely").drop("_likely")


def _marked(df: DataFrame, wanted: DataFrame, keys: list[str], how: str) -> DataFrame:
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bit = F.pmod(place, F.lit(_BITMAP))
    bitmaps = (wanted.select(F.floor(place / _BITMAP).alias("_bucket"), bit.alias("_bit"))
               .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("_bit") % 8)) % 2 == 1
    return (df.withColumns({"_bucket": F.floor(place / _BITMAP), "_bit": bit}).join(F.broadcast(bitmaps), "_bucket", how)
            .withColumn("_likely", F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bit", "_bits"))


def record_json(columns: list[str], extra: str) -> Column:
    """All values of a raw row as JSON text, nulls included; the column `extra` is added where it isn't null."""
    def text(names: list[str]) -> Column:
        return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})

    return F.when(F.col(extra).isNull(), text(columns)).otherwise(text([*columns, extra]))
