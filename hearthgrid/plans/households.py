"""Per-household views, postal lookup, domain counts and approximate household counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions import domains as D
from hearthgrid.functions.text import norm_postal
from hearthgrid.plans.radius import normalise_postal


def lookup_postal(postal: DataFrame, code: str) -> DataFrame:
    """The postal row of a typed code ('00501' and '501' give the same row); none when unknown."""
    return postal.where(F.col("postal_code") == F.lit(normalise_postal(code)))


def _per_email_count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("email").agg(F.count(F.lit(1)).alias(name))


def household_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded household: state, type, grid status, appliance and generator counts, generation sums."""
    t = tables
    gens = t["power_generation"].groupBy("email").agg(
        F.count(F.lit(1)).alias("generators"),
        F.sum("monthly_kwh").cast("long").alias("monthly_kwh"),
        F.sum("storage_kwh").cast("long").alias("storage_kwh"))
    on = t["public_utilities"].select("email").distinct().withColumn("on_grid", F.lit(True))
    zero = F.lit(0).cast("long")
    return (t["households"].select("email", "postal_code", "household_type")
            .join(t["postal"].select("postal_code", "state"), "postal_code", "left")
            .join(on, "email", "left")
            .join(_per_email_count(t["air_handler"], "air_handlers"), "email", "left")
            .join(_per_email_count(t["water_heater"], "water_heaters"), "email", "left")
            .join(gens, "email", "left")
            .select("email", "state", "household_type",
                    F.coalesce("on_grid", F.lit(False)).alias("on_grid"),
                    F.coalesce("air_handlers", zero).alias("air_handlers"),
                    F.coalesce("water_heaters", zero).alias("water_heaters"),
                    F.coalesce("generators", zero).alias("generators"),
                    "monthly_kwh", "storage_kwh"))


def household_completion_status(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded household: whether its registration may be finished.

    It may when it has an appliance and is on-grid or has a generator.
    """
    t = tables
    on = t["public_utilities"].select("email").distinct().withColumn("on_grid", F.lit(True))
    zero = F.lit(0).cast("long")
    s = (t["households"].select("email")
         .join(_per_email_count(t["appliance"], "appliance_count"), "email", "left")
         .join(_per_email_count(t["power_generation"], "generator_count"), "email", "left")
         .join(on, "email", "left")
         .select("email", F.coalesce("appliance_count", zero).alias("appliance_count"),
                 F.coalesce("generator_count", zero).alias("generator_count"),
                 F.coalesce("on_grid", F.lit(False)).alias("on_grid")))
    return s.withColumn("can_finish", (F.col("appliance_count") >= 1)
                        & (F.col("on_grid") | (F.col("generator_count") >= 1)))


def open_registrations(tables: dict[str, DataFrame], submitted: DataFrame) -> DataFrame:
    """Of the submitted households (email, seq) those that may not finish their registration, and what each lacks."""
    mine = {name: tables[name].join(submitted.select("email"), "email", "left_semi")
            for name in ("households", "appliance", "power_generation", "public_utilities")}
    return (household_completion_status(mine).where(~F.col("can_finish")).join(submitted.select("email", "seq"), "email")
            .select("email", "seq", (F.col("appliance_count") == 0).alias("lacks_appliance"),
                    (~F.col("on_grid") & (F.col("generator_count") == 0)).alias("lacks_power")))


def enum_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """The six value domains in declared order, each value with its row count in the loaded tables."""
    t = tables
    counted = {
        "household_type": t["households"].select(F.col("household_type").alias("value")),
        "utility": t["public_utilities"].select(F.col("utility").alias("value")),
        "appliance_type": t["appliance"].select(F.col("appliance_type").alias("value")),
        "heater_energy_source": t["heater"].select(F.col("energy_source").alias("value")),
        "water_heater_energy_source": t["water_heater"].select(F.col("energy_source").alias("value")),
        "generation_type": t["power_generation"].select(F.col("type").alias("value")),
    }
    counts = None
    for domain, df in counted.items():
        c = df.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).withColumn("domain", F.lit(domain))
        counts = c if counts is None else counts.unionByName(c)
    spark = t["households"].sparkSession
    domain_rows = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("domain"), F.lit(v).alias("value"), F.lit(i).alias("ordinal"))
        for d, values in D.DOMAINS.items() for i, v in enumerate(values, start=1)])))
    return domain_rows.join(counts, ["domain", "value"], "left").select(
        "domain", "value", "ordinal", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


def households_by_state_approx(household_records: DataFrame, postal: DataFrame,
                               relative_error: float = 0.005) -> DataFrame:
    """Approximate distinct emails per state over raw household rows with a loaded postal code.

    HyperLogLog++ sketches per state, merged map-side, so neither the emails
    nor a hot state's rows are gathered in one place. The default relative
    standard deviation of 0.5% keeps estimates within 2% with a wide margin.
    """
    rows = household_records.select("email", norm_postal(F.col("postal_code")).alias("postal_code"))
    return (rows.join(postal.select("postal_code", "state"), "postal_code")
            .groupBy("state").agg(F.approx_count_distinct("email", relative_error).alias("approx_households")))


def list_appliances(tables: dict[str, DataFrame], emails: DataFrame | None = None) -> DataFrame:
    """Appliances of the given households (all when `emails` is None), with their kind and roles.

    The listing behind a household's registration page: one row per
    appliance with its supertype columns and whether it is an air
    conditioner, heater or heat pump.
    """
    key = ["email", "appliance_number"]
    a = tables["appliance"]
    if emails is not None:
        a = a.join(emails.select("email").distinct(), "email", "left_semi")
    for name, table in (("is_air_conditioner", "air_conditioner"), ("is_heater", "heater"),
                        ("is_heat_pump", "heat_pump")):
        a = a.join(tables[table].select(*key, F.lit(True).alias(name)), key, "left")
    return a.select("email", "appliance_number", "appliance_type", "manufacturer", "model_name", "btu_rating",
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_air_conditioner", "is_heater",
                                                                    "is_heat_pump")])


def list_power_generation(tables: dict[str, DataFrame], emails: DataFrame | None = None) -> DataFrame:
    """Generators of the given households (all when `emails` is None)."""
    g = tables["power_generation"]
    if emails is not None:
        g = g.join(emails.select("email").distinct(), "email", "left_semi")
    return g.select("email", "power_generator_number", "type", "monthly_kwh", "storage_kwh")


def household_pages(tables: dict[str, DataFrame], emails: DataFrame) -> DataFrame:
    """What the registration pages of the given households list: email, section, number, type and the item's own columns.

    Appliances have manufacturer and model_name, generators monthly_kwh and storage_kwh. A household without items gives no row.
    """
    asked = emails.select("email").distinct()
    section = lambda name, table, number, kind: table.join(asked, "email", "left_semi").select(
        "email", F.lit(name).alias("section"), F.col(number).alias("number"), F.col(kind).alias("type"),
        *[F.col(c) if c in table.columns else F.lit(None).cast(t).alias(c)
          for c, t in (("manufacturer", "string"), ("model_name", "string"), ("monthly_kwh", "int"), ("storage_kwh", "int"))])
    return (section("appliance", tables["appliance"], "appliance_number", "appliance_type")
            .unionByName(section("generator", tables["power_generation"], "power_generator_number", "type")))


def distinct_states(postal: DataFrame) -> DataFrame:
    """The states of the postal table, each once (the choices of the state drill-down)."""
    return postal.select("state").distinct()
