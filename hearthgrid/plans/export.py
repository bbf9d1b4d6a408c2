"""The list reports as delimited text, in the order in which the report pages show them.

A report is sorted over range partitions, so no task holds a whole one. Its sorted rows are stored once; a row's position is
its place within its partition plus the number of rows in the partitions before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.plans import heating_cooling as hc
from hearthgrid.plans import manufacturers as mf
from hearthgrid.plans import water_heaters as wh

_PARTITION = 1 << 33  # Spark numbers the rows of each partition from a multiple of this

#: Per report the display order, and the columns that name a row. Text sorts by code point, nulls last.
ORDERS: dict[str, tuple[list[str], str, str | None]] = {
    "top_manufacturers": (["-num_appliances", "manufacturer"], "manufacturer", None),
    "manufacturer_model_search": (["manufacturer", "model_name"], "manufacturer", "model_name"),
    "heater_details": (["household_type"], "household_type", None),
    "air_conditioner_details": (["household_type"], "household_type", None),
    "heat_pump_details": (["household_type"], "household_type", None),
    "water_heater_by_state": (["state"], "state", None),
    "water_heater_drill_down_all_states": (["state", "energy_source"], "state", "energy_source"),
}


def list_reports(t: dict[str, DataFrame], search: str) -> dict[str, DataFrame]:
    """The reports that the pages show as lists, over one set of model tables."""
    common = t["appliance"], t["air_handler"], t["households"]
    heaters = t["households"], t["postal"], t["water_heater"], t["appliance"]
    return {
        "top_manufacturers": mf.top_manufacturers(t["appliance"]),
        "manufacturer_model_search": mf.manufacturer_model_search(t["appliance"], search),
        "heater_details": hc.heater_details(t["heater"], *common),
        "air_conditioner_details": hc.air_conditioner_details(t["air_conditioner"], *common),
        "heat_pump_details": hc.heat_pump_details(t["heat_pump"], *common),
        "water_heater_by_state": wh.water_heater_by_state(*heaters),
        "water_heater_drill_down_all_states": wh.water_heater_drill_down_all_states(*heaters),
    }


def _order(column: str) -> Column:
    return F.col(column[1:]).desc_nulls_last() if column.startswith("-") else F.col(column).asc_nulls_last()


def positioned(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows in a stored global order, with `position` 1, 2, ... without gaps."""
    kept = rows.orderBy(*map(_order, order)).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.floor(F.col("_place") / _PARTITION)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (kept.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (kept.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_place") % _PARTITION + F.col("_before") + 1).drop("_part", "_place", "_before"))


def export_reports(tables: dict[str, DataFrame], folder: str, search: str) -> DataFrame:
    """Writes each list report to `folder`/<report> and returns a row per report row: report, position, label, detail.

    The files are comma-separated with a header line each; read in name order they give the rows in display order. A null is
    written as nothing, an empty text as "", and a quote inside a field is doubled.
    """
    out = []
    for name, report in list_reports(tables, search).items():
        order, label, detail = ORDERS[name]
        rows = positioned(report, order)
        (rows.drop("position").write.option("header", True).option("escape", '"').option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}"))
        text = F.lit(None).cast("string") if detail is None else F.col(detail)
        out.append(rows.select(F.lit(name).alias("report"), "position", F.col(label).alias("label"), text.alias("detail")))
    return reduce(DataFrame.unionByName, out)
