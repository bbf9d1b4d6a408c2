"""Reports that compare postal codes and households with those around them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.rounding import half_up
from hearthgrid.operators.spatial import pairs_within
from hearthgrid.plans.radius import radius_neighbours_all

#: Search radii in miles. The last one reaches the opposite point of the earth.
RINGS = (25, 100, 400, 1_600, 6_400, 12_500)


def nearest_households(postal: DataFrame, households: DataFrame, k: int) -> DataFrame:
    """The `k` nearest postal codes with households for every postal code: centre, rank, postal_code, distance, households.

    The distance is rounded to two decimals; equally near codes rank by their number. A centre's search ends with the first ring that
    holds k codes, since all others are farther away; the others go on with a wider one, so sparse areas cost no more than their own rows.
    """
    lived = households.groupBy("postal_code").agg(F.count(F.lit(1)).alias("households"))
    targets = postal.join(lived, "postal_code").checkpoint()
    waiting, found = postal, []
    for miles in RINGS:
        near = (pairs_within(waiting, miles, targets=targets)
                .select(F.col("a").alias("centre"), F.col("b").alias("postal_code"), F.col("distance").alias("exact"), half_up(F.col("distance"), 2).alias("distance"))
                .checkpoint())
        # Codes that round to the k-th distance must all lie inside the ring.
        done = near.where(F.col("exact") <= miles - 0.01).groupBy("centre").count().where(F.col("count") >= k).select("centre")
        last = miles == RINGS[-1]
        found.append(near if last else near.join(done, "centre", "left_semi"))
        waiting = waiting.join(done, waiting["postal_code"] == done["centre"], "left_anti").checkpoint()
        if last or waiting.isEmpty():
            break
    order = Window.partitionBy("centre").orderBy("distance", F.col("postal_code").cast("long"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(lived, "postal_code").select("centre", "rank", "postal_code", "distance", "households")


def compare_with_neighbours(tables: dict[str, DataFrame], miles: int) -> DataFrame:
    """Each household's installed BTU against the other households of its type within `miles`: email, btu, peers, peers_below, peers_equal, avg_peer_btu.

    Households are never paired. Those of a code, type and capacity are one row with their number; running
    sums of these rows over a centre's neighbour codes say how many households lie below each capacity. The rows move once,
    to their centre; of the sums, only those for capacities that the centre's own households have move on.
    """
    installed = tables["appliance"].groupBy("email").agg(F.sum("btu_rating").alias("btu"))
    homes = (tables["households"].select("email", "postal_code", "household_type").join(installed, "email", "left")
             .withColumn("btu", F.coalesce("btu", F.lit(0).cast("long"))))
    alike = homes.groupBy("postal_code", "household_type", "btu").agg(F.count(F.lit(1)).alias("n"))
    pairs = radius_neighbours_all(tables["postal"], miles).select("centre", "postal_code")
    around = (pairs.join(alike, "postal_code").select("centre", "household_type", "btu", "n", (F.col("centre") == F.col("postal_code")).alias("own"))
              .repartition("centre", "household_type")
              .groupBy("centre", "household_type", "btu").agg(F.sum("n").alias("n"), F.max("own").alias("own")))
    group = Window.partitionBy("centre", "household_type")
    below = group.orderBy("btu").rowsBetween(Window.unboundedPreceding, -1)
    around = around.select(F.col("centre").alias("postal_code"), "household_type", "btu", F.col("n").alias("equal"),
                           F.coalesce(F.sum("n").over(below), F.lit(0)).alias("peers_below"),
                           F.sum("n").over(group).alias("all"), F.sum(F.col("n") * F.col("btu")).over(group).alias("total"), "own").where("own")
    peers = F.col("all") - 1
    return homes.join(around, ["postal_code", "household_type", "btu"]).select(
        "email", "btu", peers.alias("peers"), "peers_below", (F.col("equal") - 1).alias("peers_equal"),
        half_up(F.when(peers > 0, (F.col("total") - F.col("btu")) / peers), 1).alias("avg_peer_btu"))
