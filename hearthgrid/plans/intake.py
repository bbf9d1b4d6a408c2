"""Validation of submitted forms (households, appliances, generators, removals) in batches.

A batch is any set of forms; delivering a form twice (same seq) counts once.
Each validator returns every distinct form with its status; accepted rows
are shaped for the model tables. The streaming jobs run the same functions
per micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.functions import domains as D
from hearthgrid.functions.text import (float_of_text, int_of_text, is_blank, is_decimal_text, is_int_text,
                                       norm_postal, strip_ws)
from hearthgrid.operators.keys import split_by_keys, with_likely_keys
from hearthgrid.operators.numbering import position_within_group
from hearthgrid.plans.load import MODEL_TABLES, first_failure
from hearthgrid.sources.literal import literal_rows
from hearthgrid.sources.store import REMOVAL_KEYS, TableStore

ACCEPTED = "accepted"


def distinct_forms(forms: DataFrame) -> DataFrame:
    """One row per seq (later deliveries of a seq are exact copies). Only forms whose seq seems to recur move."""
    recurring = forms.groupBy("seq").count().where("count > 1")
    some, others = split_by_keys(forms, recurring, ["seq"])
    return others.unionByName(some.dropDuplicates(["seq"]))


def _of_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The table's rows of the batch's households. The table's other rows don't move, however large the batch is."""
    return with_likely_keys(table, batch, ["email"]).join(batch.select("email").distinct(), "email")


# ---------------------------------------------------------------- households

def validate_households(forms: DataFrame, households: DataFrame, postal: DataFrame) -> DataFrame:
    """Status of every household form: email_exists, unknown_postal, bad_square_footage, bad_temperature or accepted.

    Rules apply in that order and the first failing one gives the status. An
    email exists when it is a registered household or was accepted at a
    smaller seq; so a new email is accepted once, at its smallest seq that
    passes the other rules. That seq comes from a per-email minimum (a
    map-side combined aggregate, not a window), so a hot email is no hot task.
    """
    f = distinct_forms(forms).withColumn("postal_code", norm_postal(F.col("postal")))
    f = (f.join(_of_batch(households.select("email"), forms).withColumn("_registered", F.lit(True)), "email", "left")
         .join(postal.select("postal_code", F.lit(True).alias("_known_postal")), "postal_code", "left"))
    postal_ok = F.coalesce(F.col("_known_postal"), F.lit(False))
    size_ok = is_int_text(F.col("square_footage"))
    temp_ok = ((F.col("no_heat") | is_int_text(F.col("thermostat_heating")))
               & (F.col("no_cooling") | is_int_text(F.col("thermostat_cooling"))))
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    f = f.withColumn("_passes", postal_ok & size_ok & F.coalesce(temp_ok, F.lit(False)) & ~registered)
    first_ok = f.where("_passes").groupBy("email").agg(F.min("seq").alias("_first_ok"))
    f = f.join(first_ok, "email", "left")
    status = (F.when(registered, "email_exists")
              .when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")), "email_exists")
              .when(~postal_ok, "unknown_postal")
              .when(~size_ok, "bad_square_footage")
              .when(~F.coalesce(temp_ok, F.lit(False)), "bad_temperature")
              .otherwise(ACCEPTED))
    return f.withColumn("status", status).drop("_registered", "_known_postal", "_passes", "_first_ok")


def accepted_households(validated: DataFrame) -> DataFrame:
    """Household rows of accepted forms (temperatures are null when the no-heat / no-cooling flag is set)."""
    return validated.where(F.col("status") == ACCEPTED).select(
        "email", "postal_code", F.col("home_type").alias("household_type"),
        int_of_text(F.col("square_footage")).alias("square_footage"),
        F.when(~F.col("no_heat"), int_of_text(F.col("thermostat_heating"))).alias("heating"),
        F.when(~F.col("no_cooling"), int_of_text(F.col("thermostat_cooling"))).alias("cooling"),
        "seq")


def accepted_utilities(validated: DataFrame) -> DataFrame:
    """Public-utility rows of accepted forms, one per flag set (none: the household is off-grid)."""
    flags = [("has_electric", "electric"), ("has_gas", "gas"), ("has_steam", "steam"),
             ("has_liquid_fuel", "liquid fuel")]
    chosen = F.array(*[F.when(F.col(flag), F.lit(u)) for flag, u in flags])
    return (validated.where(F.col("status") == ACCEPTED)
            .select("email", F.explode(F.filter(chosen, lambda x: x.isNotNull())).alias("utility")))


# ---------------------------------------------------------------- numbering

def number_after_existing(accepted: DataFrame, existing: DataFrame, number_col: str, name: str) -> DataFrame:
    """Adds `name` = the email's largest existing `number_col` (0 if none) + rank of seq among accepted forms."""
    top = _of_batch(existing.select("email", number_col), accepted).groupBy("email").agg(F.max(number_col).alias("start"))
    return position_within_group(accepted, "email", "seq", name, start=top).withColumn(name, F.col(name).cast("int"))


# ---------------------------------------------------------------- appliances

def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def validate_appliances(forms: DataFrame, known_emails: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """Every distinct appliance form with `reason` (null when accepted) and `status`."""
    f = (distinct_forms(forms)
         .join(_of_batch(known_emails.select("email"), forms).distinct().withColumn("_known", F.lit(True)), "email", "left")
         .join(manufacturer.select(F.col("manufacturer"), F.lit(True).alias("_maker")), "manufacturer", "left"))
    air = F.col("appliance_type") == "AirHandler"
    water = F.col("appliance_type") == "WaterHeater"
    reason = first_failure([
        (F.col("_known"), "unknown household"),
        (F.col("_maker"), "unknown manufacturer"),
        (air | water, "unknown appliance type"),
        (is_int_text(F.col("btu")), "btu is not an integer"),
        (~air | is_int_text(F.col("fan_rpm")), "fan rpm is not an integer"),
        (~air | ~_flag("air_conditioner") | is_decimal_text(F.col("eer")), "eer is not a decimal"),
        (~air | ~_flag("heat_pump") | (is_decimal_text(F.col("seer")) & is_decimal_text(F.col("hspf"))),
         "seer or hspf is not a decimal"),
        (~air | ~_flag("heater") | F.col("energy_source_air").isin(*D.HEATER_SOURCES),
         "unknown heater energy source"),
        (~water | is_decimal_text(F.col("tank_size")), "tank size is not a decimal"),
        (~water | F.col("energy_source_water").isin(*D.WATER_HEATER_SOURCES), "unknown water heater energy source"),
        (~water | is_blank(F.col("temperature")) | is_int_text(F.col("temperature")),
         "temperature is not an integer"),
    ])
    return (f.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit("rejected")))
            .drop("_known", "_maker"))


def number_appliances(validated: DataFrame, appliance: DataFrame) -> DataFrame:
    """Accepted appliance forms numbered after each household's existing appliances, all form fields kept."""
    return number_after_existing(validated.where(F.col("status") == ACCEPTED), appliance,
                                 "appliance_number", "appliance_number")


APPLIANCE_INTAKE_COLUMNS = ["seq", "email", "appliance_number", "appliance_type", "manufacturer", "model_name",
                            "btu_rating"]


def appliance_rows(numbered: DataFrame) -> DataFrame:
    """Appliance-table rows of numbered forms (with seq)."""
    return numbered.select(
        "seq", "email", "appliance_number", "appliance_type", "manufacturer",
        F.when(F.col("model_name") != "", F.col("model_name")).alias("model_name"),
        int_of_text(F.col("btu")).alias("btu_rating"))


def _subtype_values(numbered: DataFrame) -> DataFrame:
    air = F.col("appliance_type") == "AirHandler"
    water = F.col("appliance_type") == "WaterHeater"
    ac, heat, hp = air & _flag("air_conditioner"), air & _flag("heater"), air & _flag("heat_pump")
    return numbered.select(
        "seq", "email", "appliance_number", "appliance_type", "manufacturer",
        F.when(F.col("model_name") != "", F.col("model_name")).alias("model_name"),
        F.when(air, int_of_text(F.col("fan_rpm"))).alias("fan_rpm"),
        ac.alias("is_air_conditioner"), heat.alias("is_heater"), hp.alias("is_heat_pump"),
        F.when(ac, float_of_text(F.col("eer"))).alias("eer"),
        F.when(hp, float_of_text(F.col("seer"))).alias("seer"),
        F.when(hp, float_of_text(F.col("hspf"))).alias("hspf"),
        F.when(heat, F.col("energy_source_air")).alias("heater_energy_source"),
        F.when(water, float_of_text(F.col("tank_size"))).alias("tank_gallons"),
        F.when(water, int_of_text(F.col("temperature"))).alias("temperature_setting"),
        F.when(water, F.col("energy_source_water")).alias("water_energy_source"))


def appliance_subtype_rows(numbered: DataFrame) -> DataFrame:
    """Subtype and role values of numbered forms, ready for the five subtype tables."""
    return _subtype_values(numbered).drop("appliance_type", "manufacturer", "model_name")


def subtype_tables(numbered: DataFrame) -> dict[str, DataFrame]:
    """The five subtype-table row sets of numbered appliance forms."""
    key = ["email", "appliance_number"]
    s = _subtype_values(numbered)
    return {
        "air_handler": s.where(F.col("appliance_type") == "AirHandler").select(*key, "fan_rpm"),
        "air_conditioner": s.where("is_air_conditioner").select(*key, "eer"),
        "heater": s.where("is_heater").select(*key, F.col("heater_energy_source").alias("energy_source")),
        "heat_pump": s.where("is_heat_pump").select(*key, "seer", "hspf"),
        "water_heater": s.where(F.col("appliance_type") == "WaterHeater").select(
            *key, "model_name", "manufacturer", "tank_gallons", "temperature_setting", F.col("water_energy_source").alias("energy_source")),
    }


# ---------------------------------------------------------------- generators

def validate_generators(forms: DataFrame, known_emails: DataFrame) -> DataFrame:
    """Every distinct generator form with `reason` (null when accepted) and `status`."""
    f = distinct_forms(forms).join(
        _of_batch(known_emails.select("email"), forms).distinct().withColumn("_known", F.lit(True)), "email", "left")
    reason = first_failure([
        (F.col("_known"), "unknown household"),
        (F.col("generator_type").isin(*D.GENERATION_TYPES), "unknown generator type"),
        (is_int_text(F.col("monthly_kwh")), "monthly kwh is not an integer"),
        (is_blank(F.col("storage_kwh")) | is_int_text(F.col("storage_kwh")), "storage kwh is not an integer"),
    ])
    return (f.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit("rejected")))
            .drop("_known"))


GENERATOR_INTAKE_COLUMNS = ["seq", "email", "power_generator_number", "type", "monthly_kwh", "storage_kwh"]


def generator_rows(validated: DataFrame, power_generation: DataFrame) -> DataFrame:
    """Accepted generator forms numbered after each household's existing generators."""
    numbered = number_after_existing(validated.where(F.col("status") == ACCEPTED), power_generation,
                                     "power_generator_number", "power_generator_number")
    return numbered.select(
        "seq", "email", "power_generator_number", F.col("generator_type").alias("type"),
        int_of_text(F.col("monthly_kwh")).alias("monthly_kwh"),
        F.when(strip_ws(F.col("storage_kwh")) != "", int_of_text(F.col("storage_kwh"))).alias("storage_kwh"))


# ---------------------------------------------------------------- registration

DECISIONS = "submission_decisions"
#: Accepted and rejected household forms, and the numbered rows of accepted appliance and generator forms.
SUBMITTED = {"household": "submitted_households", "appliance": "submitted_appliances", "generator": "submitted_generators"}


def _undecided(store: TableStore, forms: DataFrame, kind: str) -> DataFrame:
    """The forms that no earlier run has decided, told by their seq.

    Only decisions in the forms' own range of seqs are read. Seqs follow arrival, so a batch's
    cost doesn't grow with the number of earlier ones.
    """
    if not store.has(DECISIONS):
        return forms
    first, last = forms.agg(F.min("seq"), F.max("seq")).first()
    decided = store.read(DECISIONS).where((F.col("form") == kind) & F.col("seq").between(first, last))
    return forms.join(decided.select("seq"), "seq", "left_anti")


def commit_submissions(spark, store_root: str, households: DataFrame | None = None, appliances: DataFrame | None = None,
                       generators: DataFrame | None = None) -> DataFrame:
    """Register submitted forms in the stored model tables; returns the store's decisions (form, seq, email, status, reason).

    Accepted rows are appended to the model tables that the reports read, together with the decisions on all
    forms, in one commit: a run stopped before it has changed nothing. A form that was decided earlier, told by
    its seq, is left out, so a rerun adds nothing. The forms as decided are kept too (`SUBMITTED`). Batches may
    hold forms of some kinds only, as those of a stream do.
    """
    store = TableStore(spark, store_root)
    t = store.read_all(MODEL_TABLES)
    known, added, kept, decided = t["households"].select("email"), {}, {}, []

    def decide(kind: str, forms: DataFrame, reason: Column) -> None:
        decided.append(forms.select(F.lit(kind).alias("form"), "seq", "email", "status", reason.alias("reason")))

    if households is not None:
        homes = validate_households(_undecided(store, households, "household"), t["households"], t["postal"]).checkpoint()
        known = known.unionByName(homes.where(F.col("status") == ACCEPTED).select("email"))
        added |= {"households": accepted_households(homes), "public_utilities": accepted_utilities(homes)}
        kept[SUBMITTED["household"]] = homes
        decide("household", homes, F.when(F.col("status") != ACCEPTED, F.col("status")))
    if appliances is not None:
        items = validate_appliances(_undecided(store, appliances, "appliance"), known, t["manufacturer"]).checkpoint()
        numbered = number_appliances(items, t["appliance"]).checkpoint()
        added |= {"appliance": appliance_rows(numbered), **subtype_tables(numbered)}
        kept[SUBMITTED["appliance"]] = numbered
        decide("appliance", items, F.col("reason"))
    if generators is not None:
        sources = validate_generators(_undecided(store, generators, "generator"), known).checkpoint()
        generation = generator_rows(sources, t["power_generation"]).checkpoint()
        added["power_generation"] = kept[SUBMITTED["generator"]] = generation
        decide("generator", sources, F.col("reason"))
    if decided:
        store.append({**{name: rows.to(t[name].schema) for name, rows in added.items()}, **kept,
                      DECISIONS: reduce(DataFrame.unionByName, decided)})
    return store.read(DECISIONS)


# ---------------------------------------------------------------- removals

def removed_items(forms: DataFrame, appliance: DataFrame, power_generation: DataFrame) -> DataFrame:
    """Items the removal forms name that exist: target, email, number (each once)."""
    f = forms.select("target", "email", F.col("number").cast("int")).distinct()

    def existing(target: str, table: DataFrame, number: str) -> DataFrame:
        asked, key = f.where(F.col("target") == target), ["email", "number"]
        items = table.select("email", F.col(number).cast("int").alias("number"))
        return asked.join(with_likely_keys(items, asked, key), key, "left_semi")

    return (existing("appliance", appliance, "appliance_number")
            .unionByName(existing("generator", power_generation, "power_generator_number")).select("target", "email", "number"))


def apply_removals(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """Tables without the removed items: appliances with all five subtype rows, and generators."""
    named = lambda target, number: removed.where(F.col("target") == target).select("email", F.col("number").alias(number))
    return {**tables, **{name: tables[name].join(named(*key), ["email", key[1]], "left_anti")
                         for name, key in REMOVAL_KEYS.items()}}


def commit_removals(spark, store_root: str, forms: DataFrame) -> DataFrame:
    """Apply removal requests to the stored model tables; returns the removed items.

    The items' marks and the decisions on the requests are committed in one step: an appliance never goes without
    its subtype rows. No table is written again. Requests that were decided earlier are left out, so a rerun removes
    nothing, not even an item that has got a removed one's number since.
    """
    store = TableStore(spark, store_root)
    asked = distinct_forms(_undecided(store, forms, "removal")).checkpoint()
    removed = removed_items(asked, store.read("appliance"), store.read("power_generation")).checkpoint()
    found = asked.join(removed.withColumn("_found", F.lit(True)), ["target", "email", "number"], "left")
    decided = found.select(F.lit("removal").alias("form"), "seq", "email", F.when(F.col("_found"), ACCEPTED).otherwise("rejected").alias("status"),
                           F.when(F.col("_found").isNull(), "nothing to remove").alias("reason"))
    store.append({DECISIONS: decided}, removed)
    return removed


# ---------------------------------------------------------------- all forms

CHANGES_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), *[
    T.StructField(name, T.LongType()) for name in ("rows_before", "added", "removed", "rows_after")]])


def process_submissions(spark, store_root: str, households: DataFrame, appliances: DataFrame, generators: DataFrame,
                        removals: DataFrame) -> DataFrame:
    """Apply all forms to the stored model tables, removals last; returns each table's rows_before, added, removed and rows_after.

    The two commits (registrations, removals) each happen wholly or not at all, and forms decided by an
    earlier run are left out: a stopped run is finished by the next, and a rerun changes no table.
    """
    before = TableStore(spark, store_root).commits()
    commit_submissions(spark, store_root, households, appliances, generators)
    grown = TableStore(spark, store_root).commits()
    commit_removals(spark, store_root, removals)
    after = TableStore(spark, store_root).commits()
    return literal_rows(spark, CHANGES_SCHEMA, [(n, before[n], grown[n] - before[n], grown[n] - after[n], after[n]) for n in MODEL_TABLES])
