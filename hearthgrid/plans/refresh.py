"""Recompute the menu reports from the stored model tables, write each as its own table, and tell which figures changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.plans import heating_cooling as hc
from hearthgrid.plans import manufacturers as mf
from hearthgrid.plans import off_grid as og
from hearthgrid.plans import radius as rd
from hearthgrid.plans import water_heaters as wh
from hearthgrid.plans.load import stored_model
from hearthgrid.sources.literal import literal_rows
from hearthgrid.sources.store import TableStore


def menu_reports(t: dict[str, DataFrame], radius_miles: int = 25) -> dict[str, DataFrame]:
    """The reports of the menu, by name, over one set of model tables."""
    h, u, g = t["households"], t["public_utilities"], t["power_generation"]
    return {
        "top_manufacturers": mf.top_manufacturers(t["appliance"]),
        "manufacturer_appliance_counts_all": mf.manufacturer_appliance_counts_all(
            t["appliance"], t["air_conditioner"], t["heater"], t["heat_pump"]),
        "heating_cooling_details": hc.heating_cooling_details(t),
        "water_heater_by_state": wh.water_heater_by_state(h, t["postal"], t["water_heater"], t["appliance"]),
        "water_heater_drill_down_all_states": wh.water_heater_drill_down_all_states(
            h, t["postal"], t["water_heater"], t["appliance"]),
        "off_grid_by_state": og.off_grid_by_state(h, u, t["postal"]),
        "off_grid_avg_battery": og.off_grid_avg_battery(h, u, g),
        "off_grid_generation_mix": og.off_grid_generation_mix(h, u, g),
        "off_grid_household_type_pct": og.off_grid_household_type_pct(h, u, g),
        "off_grid_tank_compare": og.off_grid_tank_compare(h, u, t["water_heater"]),
        "off_grid_appliance_btu": og.off_grid_appliance_btu(h, u, g, t["appliance"], t["air_conditioner"],
                                                            t["heat_pump"], t["heater"], t["water_heater"]),
        "radius_report_batch": rd.radius_report_batch(t, radius_miles),
    }


def report_refresh(spark: SparkSession, tables: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Write every menu report into a table store; returns (report_name, rows)."""
    store = TableStore(spark, store_root)
    rows = [(name, store.write(name, df)) for name, df in menu_reports(tables).items()]
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("rows", T.LongType())])
    return literal_rows(spark, schema, rows)


#: Reports whose figures are followed, with the columns that name a row.
FOLLOWED = {"manufacturer_appliance_counts_all": ["manufacturer"], "heater_details": ["household_type"],
            "air_conditioner_details": ["household_type"], "heat_pump_details": ["household_type"],
            "water_heater_by_state": ["state"], "water_heater_drill_down_all_states": ["state", "energy_source"],
            "off_grid_by_state": ["state"], "off_grid_appliance_btu": ["atype"]}


def report_figures(t: dict[str, DataFrame]) -> DataFrame:
    """Every number of the followed reports: report, label (of its row), measure (its column) and value."""
    homes = t["appliance"], t["air_handler"], t["households"]
    reports = {**menu_reports(t), "heater_details": hc.heater_details(t["heater"], *homes),
               "air_conditioner_details": hc.air_conditioner_details(t["air_conditioner"], *homes),
               "heat_pump_details": hc.heat_pump_details(t["heat_pump"], *homes)}

    def figures(name: str, labels: list[str]) -> DataFrame:
        report = reports[name]
        label = F.col(labels[0]) if len(labels) == 1 else F.concat_ws("|", *labels)
        measures = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType)]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return report.select(F.lit(name).alias("report"), label.alias("label"), F.inline(values))

    return reduce(DataFrame.unionByName, [figures(*item) for item in FOLLOWED.items()])


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """The figures that differ: report, label, measure, old_value, new_value; null where a report lacks the row or the number."""
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return (both.groupBy("report", "label", "measure")
            .agg(F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def update_reports(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Store the followed figures of two versions of the registry, each once, and what changed between them; returns the changes.

    The figures lie in a store `figures` within each version's folder. A finished comparison is read back, not made again.
    """
    old, new = TableStore(spark, f"{old_root}/figures"), TableStore(spark, f"{new_root}/figures")
    for store, root in ((old, old_root), (new, new_root)):
        if not store.has("figures"):
            store.write("figures", report_figures(stored_model(spark, root)))
    if not new.has("changes"):
        new.write("changes", changed_figures(old.read("figures"), new.read("figures")))
    return new.read("changes")
