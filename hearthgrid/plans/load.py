"""Batch load: five raw tables -> eleven model tables and a quarantine table.

Rules shared by every table:
  * exact repeated rows count once;
  * a key carried by two or more different (normalised) rows is a key
    conflict, and none of its rows loads;
  * a row that breaks a rule of its table does not load;
  * a row with text that its column's type can't hold does not load;
  * every raw row that does not load goes to the quarantine table with its
    source table, a reason and its raw values as JSON.

Each table is resolved with one shuffle of its keys, dealt by their first column, which
also serves the join with its households; whole rows move only where a key recurs or its
household is missing. The fixed-size postal and manufacturer tables are
small enough for Spark to broadcast on its own size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.functions import domains as D
from hearthgrid.functions.text import norm_postal, split_list
from hearthgrid.operators.keys import any_null, record_json, resolve_in_place, resolve_keys, with_likely_keys
from hearthgrid.sources import raw as raw_src
from hearthgrid.sources.literal import literal_rows
from hearthgrid.sources.raw import UNREADABLE
from hearthgrid.sources.store import TableStore

MODEL_TABLES = ("postal", "manufacturer", "households", "public_utilities", "appliance", "air_handler",
                "air_conditioner", "heater", "heat_pump", "water_heater", "power_generation")

QUARANTINE_SCHEMA = "source_table string, reason string, record string"
LOAD_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


@dataclass
class Load:
    """Model tables by name, the quarantine, and the validated wide rows the subtype tables come from."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    staged_households: DataFrame
    staged_appliances: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first check that is not true (null counts as failed); null when all pass."""
    out = None
    for ok, reason in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(reason)) if out is None else out.when(bad, F.lit(reason))
    return out


def _readable() -> tuple[Column, str]:
    return F.col(UNREADABLE).isNull(), "unreadable value"


def _quarantine(keyed_raw: DataFrame, raw_cols: list[str], keys: list[str], rejected: DataFrame,
                source: str) -> DataFrame:
    """Distinct raw rows of rejected keys, plus raw rows whose key is null."""
    keyed_raw = raw_src.with_unreadable(keyed_raw)
    missing = keyed_raw.where(any_null(keys)).select(
        F.lit(source).alias("source_table"), F.lit("missing key").alias("reason"),
        record_json(raw_cols, UNREADABLE).alias("record"))
    likely = with_likely_keys(keyed_raw, rejected, keys)
    bad = likely.join(rejected.select(*keys, "reason"), on=keys, how="inner").select(
        F.lit(source).alias("source_table"), "reason", record_json(raw_cols, UNREADABLE).alias("record"))
    return missing.unionByName(bad).distinct()


# ---------------------------------------------------------------- postal codes

POSTAL_RAW = ["Zip", "City", "State", "Latitude", "Longitude"]


def _postal_mapped(raw: DataFrame) -> DataFrame:
    return raw_src.with_unreadable(raw).select(*POSTAL_RAW, UNREADABLE,
                      norm_postal(F.col("Zip")).alias("postal_code"),
                      F.regexp_replace("City", "'", '"').alias("n_city"),
                      F.col("State").alias("n_state"),
                      F.col("Latitude").alias("n_latitude"),
                      F.col("Longitude").alias("n_longitude"))


def resolve_postal_codes(raw: DataFrame) -> DataFrame:
    """One row per normalised postal code with its mapped columns and a reject `reason` (null: loads).

    postal_code is Zip trimmed of white space and of leading zeros, so '00501',
    '501' and ' 00501' name one code; every ' in City becomes ".
    """
    r = resolve_keys(_postal_mapped(raw), ["postal_code"], ["n_city", "n_state", "n_latitude", "n_longitude", UNREADABLE])
    reason = first_failure([
        (~F.col("conflict"), "key conflict: postal code with different rows"),
        _readable(),
        (F.col("postal_code").rlike(r"^[0-9]{1,5}$"), "postal code is not 1 to 5 digits"),
        (F.col("n_city").isNotNull() & F.col("n_state").isNotNull()
         & F.col("n_latitude").isNotNull() & F.col("n_longitude").isNotNull(), "missing field"),
        (F.length("n_city") <= 50, "city longer than 50 characters"),
        (F.length("n_state") <= 50, "state longer than 50 characters"),
    ])
    return r.withColumn("reason", reason)


def postal_from(resolved: DataFrame) -> DataFrame:
    """Postal table (postal_code, city, state, latitude, longitude) of resolved postal codes."""
    return resolved.where(F.col("reason").isNull()).select(
        "postal_code", F.col("n_city").alias("city"), F.col("n_state").alias("state"),
        F.col("n_latitude").alias("latitude"), F.col("n_longitude").alias("longitude"))


def postal_quarantine(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    return _quarantine(_postal_mapped(raw), POSTAL_RAW, ["postal_code"], resolved.where(F.col("reason").isNotNull()),
                       "postal_codes")


def load_postal_codes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postal table and its quarantine rows."""
    r = resolve_postal_codes(raw)
    return postal_from(r), postal_quarantine(raw, r)


# ---------------------------------------------------------------- manufacturers

def load_manufacturers(raw: DataFrame) -> DataFrame:
    """Manufacturer table: distinct non-null names, kept as exact text."""
    return raw.where(F.col("manufacturer_name").isNotNull()).select(
        F.col("manufacturer_name").alias("manufacturer")).distinct()


# ---------------------------------------------------------------- households

HOUSEHOLD_RAW = ["email", "postal_code", "household_type", "square_footage", "heating", "cooling", "utilities"]


def resolve_households(raw: DataFrame, postal: DataFrame) -> DataFrame:
    """One row per email with its normalised columns and a reject `reason` (null: loads)."""
    mapped = raw_src.with_unreadable(raw).select(*HOUSEHOLD_RAW, UNREADABLE, norm_postal(F.col("postal_code")).alias("postal_norm"))
    r = resolve_in_place(mapped, ["email"],
                         ["postal_norm", "household_type", "square_footage", "heating", "cooling", "utilities", UNREADABLE])
    known = postal.select(F.col("postal_code").alias("postal_norm"), F.lit(True).alias("_known_postal"))
    r = r.join(known, "postal_norm", "left")
    reason = first_failure([
        (~F.col("conflict"), "key conflict: email with different rows"),
        _readable(),
        (F.length("email") <= 250, "email longer than 250 characters"),
        (F.col("_known_postal"), "unknown postal code"),
        (F.col("household_type").isin(*D.HOUSEHOLD_TYPES), "unknown household type"),
        (F.col("square_footage").isNotNull(), "missing square footage"),
    ])
    return r.withColumn("reason", reason)


def households_staged(resolved: DataFrame) -> DataFrame:
    """Loaded households with their raw utility list (the households table plus `utilities`)."""
    return resolved.where(F.col("reason").isNull()).select(
        "email", F.col("postal_norm").alias("postal_code"), "household_type", "square_footage",
        "heating", "cooling", "utilities")


def households_quarantine(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    return _quarantine(raw, HOUSEHOLD_RAW, ["email"], resolved.where(F.col("reason").isNotNull()),
                       "household_records")


def load_households(raw: DataFrame, postal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated households with their raw utility list, and quarantine rows.

    The households table is the first result without the `utilities` column.
    """
    r = resolve_households(raw, postal)
    return households_staged(r), households_quarantine(raw, r)


HOUSEHOLD_COLUMNS = ["email", "postal_code", "household_type", "square_footage", "heating", "cooling"]


def load_public_utilities(staged_households: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct (email, utility) of the loaded households; unknown entries to quarantine.

    The utility list is split at commas, entries trimmed, empty entries
    dropped. A household with no list is off-grid and gets no row.
    """
    entries = staged_households.select(
        "email", F.explode(F.array_distinct(split_list(F.col("utilities")))).alias("utility"))
    utilities = entries.where(F.col("utility").isin(*D.UTILITIES))
    quarantine = entries.where(~F.col("utility").isin(*D.UTILITIES)).select(
        F.lit("household_records").alias("source_table"), F.lit("unknown utility").alias("reason"),
        F.to_json(F.struct("email", F.col("utility").alias("entry"))).alias("record"))
    return utilities, quarantine


# ---------------------------------------------------------------- appliances

APPLIANCE_RAW = ["household_email", "appliance_number", "manufacturer_name", "model", "btu", "appliance_type",
                 "rpm", "air_handler_types", "eer", "seer", "hspf", "energy_source", "tank_size", "temperature"]


APPLIANCE_KEY = ["household_email", "appliance_number"]


def resolve_appliances(raw: DataFrame, households: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """One row per (email, number) with its raw columns, role flags and a reject `reason` (null: loads)."""
    keys = APPLIANCE_KEY
    r = resolve_in_place(raw_src.with_unreadable(raw), keys, [*(c for c in APPLIANCE_RAW if c not in keys), UNREADABLE],
                         households.select(F.col("email").alias("household_email")))
    makers = manufacturer.select(F.col("manufacturer").alias("manufacturer_name"), F.lit(True).alias("_maker"))
    r = r.join(makers, "manufacturer_name", "left")
    roles = F.col("_roles")
    r = (r.withColumn("_roles", split_list(F.col("air_handler_types")))
         .withColumns({"is_air_conditioner": F.coalesce(F.array_contains(roles, "air_conditioner"), F.lit(False)),
                       "is_heater": F.coalesce(F.array_contains(roles, "heater"), F.lit(False)),
                       "is_heat_pump": F.coalesce(F.array_contains(roles, "heatpump"), F.lit(False))})
         .drop("_roles"))
    air = F.col("appliance_type") == "air_handler"
    water = F.col("appliance_type") == "water_heater"
    reason = first_failure([
        (~F.col("conflict"), "key conflict: appliance with different rows"),
        _readable(),
        (F.col("has_parent"), "unknown household"),
        (F.col("btu").isNotNull(), "missing btu"),
        (F.col("_maker"), "unknown manufacturer"),
        (F.col("model").isNull() | (F.length("model") <= 250), "model longer than 250 characters"),
        (air | water, "unknown appliance type"),
        (~air | F.col("rpm").isNotNull(), "air handler without rpm"),
        (~air | ~F.col("is_air_conditioner") | F.col("eer").isNotNull(), "air conditioner without eer"),
        (~air | ~F.col("is_heater") | F.col("energy_source").isin(*D.RAW_HEATER_SOURCES),
         "heater with unknown energy source"),
        (~air | ~F.col("is_heat_pump") | (F.col("seer").isNotNull() & F.col("hspf").isNotNull()),
         "heat pump without seer or hspf"),
        (~water | F.col("tank_size").isNotNull(), "water heater without tank size"),
        (~water | F.col("energy_source").isin(*D.WATER_HEATER_SOURCES), "water heater with unknown energy source"),
    ])
    return r.withColumn("reason", reason).drop("has_parent", "_maker", "conflict")


def appliances_staged(resolved: DataFrame) -> DataFrame:
    """Loaded appliances as wide rows: supertype columns, role flags and subtype fields."""
    return resolved.where(F.col("reason").isNull()).select(
        F.col("household_email").alias("email"), "appliance_number",
        F.col("model").alias("model_name"), F.col("manufacturer_name").alias("manufacturer"),
        F.col("btu").alias("btu_rating"),
        D.recode(F.col("appliance_type"), D.RAW_APPLIANCE_TYPES).alias("appliance_type"),
        "rpm", "is_air_conditioner", "is_heater", "is_heat_pump", "eer", "seer", "hspf",
        "energy_source", "tank_size", "temperature")


def appliances_quarantine(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    return _quarantine(raw, APPLIANCE_RAW, APPLIANCE_KEY, resolved.where(F.col("reason").isNotNull()),
                       "appliance_records")


def load_appliances(raw: DataFrame, households: DataFrame, manufacturer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated wide appliance rows and quarantine rows."""
    r = resolve_appliances(raw, households, manufacturer)
    return appliances_staged(r), appliances_quarantine(raw, r)


APPLIANCE_COLUMNS = ["email", "appliance_number", "model_name", "manufacturer", "btu_rating", "appliance_type"]


def appliance_table(staged: DataFrame) -> DataFrame:
    return staged.select(*APPLIANCE_COLUMNS)


def air_handler_table(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("appliance_type") == "AirHandler").select(
        "email", "appliance_number", F.col("rpm").alias("fan_rpm"))


def air_conditioner_table(staged: DataFrame) -> DataFrame:
    return staged.where((F.col("appliance_type") == "AirHandler") & F.col("is_air_conditioner")).select(
        "email", "appliance_number", "eer")


def heater_table(staged: DataFrame) -> DataFrame:
    return staged.where((F.col("appliance_type") == "AirHandler") & F.col("is_heater")).select(
        "email", "appliance_number",
        D.recode(F.col("energy_source"), D.RAW_HEATER_SOURCES).alias("energy_source"))


def heat_pump_table(staged: DataFrame) -> DataFrame:
    return staged.where((F.col("appliance_type") == "AirHandler") & F.col("is_heat_pump")).select(
        "email", "appliance_number", "seer", "hspf")


def water_heater_table(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("appliance_type") == "WaterHeater").select(
        "email", "appliance_number", "model_name", "manufacturer",
        F.col("tank_size").alias("tank_gallons"), F.col("temperature").alias("temperature_setting"),
        "energy_source")


# ---------------------------------------------------------------- power generation

GENERATOR_RAW = ["household_email", "power_number", "energy_source", "kilowatt_hours", "battery"]


GENERATOR_KEY = ["household_email", "power_number"]


def resolve_power_generation(raw: DataFrame, households: DataFrame) -> DataFrame:
    """One row per (email, power number) with its raw columns and a reject `reason` (null: loads)."""
    keys = GENERATOR_KEY
    r = resolve_in_place(raw_src.with_unreadable(raw), keys, ["energy_source", "kilowatt_hours", "battery", UNREADABLE],
                         households.select(F.col("email").alias("household_email")))
    reason = first_failure([
        (~F.col("conflict"), "key conflict: generator with different rows"),
        _readable(),
        (F.col("has_parent"), "unknown household"),
        (F.col("kilowatt_hours").isNotNull(), "missing kilowatt hours"),
        (F.col("energy_source").isin(*D.RAW_GENERATION_TYPES), "unknown energy source"),
    ])
    return r.withColumn("reason", reason).drop("has_parent", "conflict")


def power_generation_from(resolved: DataFrame) -> DataFrame:
    """Power-generation table (wind-turbine recoded to wind turbine) of resolved generators."""
    return resolved.where(F.col("reason").isNull()).select(
        F.col("household_email").alias("email"), F.col("power_number").alias("power_generator_number"),
        D.recode(F.col("energy_source"), D.RAW_GENERATION_TYPES).alias("type"),
        F.col("kilowatt_hours").alias("monthly_kwh"), F.col("battery").alias("storage_kwh"))


def power_generation_quarantine(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    return _quarantine(raw, GENERATOR_RAW, GENERATOR_KEY, resolved.where(F.col("reason").isNotNull()),
                       "generator_records")


def load_power_generation(raw: DataFrame, households: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Power-generation table and quarantine rows."""
    r = resolve_power_generation(raw, households)
    return power_generation_from(r), power_generation_quarantine(raw, r)


# ---------------------------------------------------------------- whole model

def load_model(raw: dict[str, DataFrame]) -> Load:
    """All model tables from the five raw tables, lazily (nothing runs until an action)."""
    postal, q_postal = load_postal_codes(raw["postal_codes"])
    manufacturer = load_manufacturers(raw["manufacturers"])
    staged_h, q_house = load_households(raw["household_records"], postal)
    households = staged_h.select(*HOUSEHOLD_COLUMNS)
    utilities, q_util = load_public_utilities(staged_h)
    staged_a, q_app = load_appliances(raw["appliance_records"], households, manufacturer)
    generation, q_gen = load_power_generation(raw["generator_records"], households)
    return _assemble(postal, manufacturer, staged_h, utilities, staged_a, generation,
                     [q_postal, q_house, q_util, q_app, q_gen])


def _assemble(postal, manufacturer, staged_h, utilities, staged_a, generation, quarantines) -> Load:
    tables = {
        "postal": postal,
        "manufacturer": manufacturer,
        "households": staged_h.select(*HOUSEHOLD_COLUMNS),
        "public_utilities": utilities,
        "appliance": appliance_table(staged_a),
        "air_handler": air_handler_table(staged_a),
        "air_conditioner": air_conditioner_table(staged_a),
        "heater": heater_table(staged_a),
        "heat_pump": heat_pump_table(staged_a),
        "water_heater": water_heater_table(staged_a),
        "power_generation": generation,
    }
    quarantine = quarantines[0]
    for q in quarantines[1:]:
        quarantine = quarantine.unionByName(q)
    return Load(tables, quarantine, staged_h, staged_a)


def load_from_dir(spark: SparkSession, raw_dir: str) -> Load:
    """The model of the raw Parquet tables in `raw_dir`, lazily."""
    return load_model(raw_src.read_bulk(spark, raw_dir))


def _load_steps(raw: dict[str, DataFrame]) -> list[tuple[str, tuple[str, ...], object]]:
    """(table, tables it needs, build from a getter of stored tables), parents before children."""
    def hs(g):
        return households_staged(g("staging_households"))

    def aps(g):
        return appliances_staged(g("staging_appliances"))

    steps = [
        ("staging_postal", (), lambda g: resolve_postal_codes(raw["postal_codes"])),
        ("manufacturer", (), lambda g: load_manufacturers(raw["manufacturers"])),
        ("postal", ("staging_postal",), lambda g: postal_from(g("staging_postal"))),
        ("staging_households", ("postal",), lambda g: resolve_households(raw["household_records"], g("postal"))),
        ("households", ("staging_households",), lambda g: hs(g).select(*HOUSEHOLD_COLUMNS)),
        ("public_utilities", ("households",), lambda g: load_public_utilities(hs(g))[0]),
        ("staging_appliances", ("households", "manufacturer"),
         lambda g: resolve_appliances(raw["appliance_records"], g("households"), g("manufacturer"))),
        ("staging_power_generation", ("households",),
         lambda g: resolve_power_generation(raw["generator_records"], g("households"))),
        ("appliance", ("staging_appliances",), lambda g: appliance_table(aps(g))),
        ("power_generation", ("staging_power_generation",), lambda g: power_generation_from(g("staging_power_generation"))),
    ]
    for name, build in (("air_handler", air_handler_table), ("air_conditioner", air_conditioner_table),
                        ("heater", heater_table), ("heat_pump", heat_pump_table),
                        ("water_heater", water_heater_table)):
        steps.append((name, ("appliance",), lambda g, b=build: b(aps(g))))
    steps.append(("quarantine", ("staging_postal", "staging_households", "staging_appliances",
                                 "staging_power_generation"), lambda g: (
        postal_quarantine(raw["postal_codes"], g("staging_postal"))
        .unionByName(households_quarantine(raw["household_records"], g("staging_households")))
        .unionByName(load_public_utilities(hs(g))[1])
        .unionByName(appliances_quarantine(raw["appliance_records"], g("staging_appliances")))
        .unionByName(power_generation_quarantine(raw["generator_records"], g("staging_power_generation"))))))
    return steps


def initial_load(spark: SparkSession, raw_dir: str, store_root: str) -> DataFrame:
    """Run the whole batch load of the Parquet tables in `raw_dir` once into a table store (see `load_once`)."""
    return load_once(spark, raw_src.read_bulk(spark, raw_dir), store_root)


def load_once(spark: SparkSession, raw: dict[str, DataFrame], store_root: str, parallel: int = 4) -> DataFrame:
    """Run the whole batch load of the five bulk tables once into a table store; returns (table_name, rows) per model table.

    Each raw table is resolved once into a staging table that keeps every
    key with its reject reason; the model tables and the quarantine are
    derived from those, so no validation runs twice. A table is written only
    after the tables it depends on are committed (parents before children,
    the appliance table before its subtype tables); independent tables are
    written concurrently. Each table is all-or-nothing. When every table is
    already committed nothing is written and the existing counts are
    returned; after a stop midway, a new run writes only the tables without
    a commit record, so no row is ever duplicated.
    """
    from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

    store = TableStore(spark, store_root)
    done = store.commits()
    steps = _load_steps(raw)
    pending = {name: (deps, build) for name, deps, build in steps if name not in done}

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        running = {}
        while pending or running:
            committed = store.commits()
            for name in [n for n, (deps, _) in pending.items() if all(d in committed for d in deps)]:
                build = pending.pop(name)[1]
                running[pool.submit(lambda n=name, b=build: store.write(n, b(store.read)))] = name
            if not running:
                raise RuntimeError(f"load steps cannot start: {sorted(pending)}")
            finished, _ = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                running.pop(future)
                future.result()
    done = store.commits()
    rows = [(t, done[t]) for t in MODEL_TABLES]
    return literal_rows(spark, LOAD_COUNTS_SCHEMA, rows)


def stored_model(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """The eleven model tables of a completed initial load."""
    return TableStore(spark, store_root).read_all(MODEL_TABLES)


def stored_load(spark: SparkSession, store_root: str) -> Load:
    """Model tables and quarantine of a completed initial load."""
    store = TableStore(spark, store_root)
    t = store.read_all((*MODEL_TABLES, "quarantine", "staging_households", "staging_appliances"))
    tables = {n: t[n] for n in MODEL_TABLES}
    return Load(tables, t["quarantine"], households_staged(t["staging_households"]),
                appliances_staged(t["staging_appliances"]))
