"""Batch load: key resolution, validation, quarantine, subtype routing and the stored load."""

import json

from pyspark.sql import functions as F

from hearthgrid.plans import load as ld
from hearthgrid.sources import raw as raw_src
from hearthgrid.sources.store import TableStore
from tests.helpers import raw_table, rows_of, same_rows

# Made-up registry rows for the tests: codes, cities, e-mail addresses and makers are invented.
POSTAL = [
    ("00501", "Holts'ville", "NY", 40.8, -73.0),
    ("501", "Holts'ville", "NY", 40.8, -73.0),        # same code, same mapped row: counts once
    (" 06077", "Staffordville", "CT", 41.9, -72.2),
    ("41620", "Risel", "QB", 43.4, -81.1),
    ("041620", "Risel Annex", "QB", 43.4, -81.1),      # same code after zeros, other city: conflict
    ("12345", "Nowhere", "XX", None, -80.0),           # null latitude
    ("000", "Zero", "XX", 10.0, 10.0),                 # no digits left
    ("6077", "Staffordville", "CT", 41.9, -72.2),      # equal to ' 06077' after mapping
]
HOUSEHOLDS = [
    ("a@example.test", "501", "house", 1200, 70, None, "electric, gas,,electric"),
    ("a@example.test", "501", "house", 1200, 70, None, "electric, gas,,electric"),   # exact repeat
    ("b@example.test", "6077 ", "apartment", 800, None, 74, None),                  # off-grid
    ("c@example.test", "6077", "House", 900, 68, 72, "gas"),                         # bad type
    ("d@example.test", "41620", "townhome", 1000, 68, 72, "gas"),                    # conflicting postal code
    ("e@example.test", "501", "condominium", 700, 68, 72, "steam"),
    ("e@example.test", "501", "condominium", 750, 68, 72, "steam"),                  # key conflict
    ("f@example.test", "00501", "tiny house", None, 68, 72, "gas"),                  # no size
    ("g@example.test", "501", "modular home", 500, 66, 70, "Propane,liquid fuel"),   # unknown entry
]
MAKERS = [("Acme  Heat",), ("Borealis",)]
APPLIANCES = [
    # email, number, maker, model, btu, type, rpm, roles, eer, seer, hspf, source, tank, temp
    ("a@example.test", 1, "Acme  Heat", "X1", 30000, "air_handler", 1200, "heater, air_conditioner", 10.5, None, None,
     "thermosolar", None, None),
    ("a@example.test", 2, "Borealis", None, 20000, "water_heater", None, None, None, None, None, "gas", 40.5, None),
    ("a@example.test", 3, "Borealis", "Y", 25000, "air_handler", 1100, "heatpump", None, 16.0, 9.0, None, None, None),
    ("a@example.test", 4, "Borealis", "Y", 25000, "air_handler", 1100, "heater", None, None, None, "propane",
     None, None),                                                                      # unknown heater source
    ("a@example.test", 5, "Acme Heat", "Z", 25000, "air_handler", 1100, None, None, None, None, None, None, None),
    ("A@example.test", 1, "Borealis", "Z", 25000, "air_handler", 1100, None, None, None, None, None, None, None),
    ("b@example.test", 1, "Borealis", "W", 9000, "water_heater", None, None, None, None, None, "heat pump", None,
     120),                                                                             # no tank
    ("b@example.test", 2, "Borealis", "W", 9000, "water_heater", None, None, None, None, None, "electric", 30.0,
     120),
    ("b@example.test", 2, "Borealis", "W", 9500, "water_heater", None, None, None, None, None, "electric", 30.0,
     120),                                                                             # key conflict
    ("b@example.test", 3, "Borealis", "W", 9000, "boiler", None, None, None, None, None, "gas", 30.0, 120),
]
GENERATORS = [
    ("b@example.test", 1, "wind-turbine", 300, None),
    ("b@example.test", 2, "solar", 200, 12),
    ("b@example.test", 3, "hydro", 200, 12),
    ("b@example.test", 4, "solar", None, 12),
    ("zz@example.test", 1, "solar", 100, None),
]


def _raw(spark):
    return {
        "postal_codes": raw_table(spark, "postal_codes", POSTAL),
        "manufacturers": raw_table(spark, "manufacturers", MAKERS),
        "household_records": raw_table(spark, "household_records", HOUSEHOLDS),
        "appliance_records": raw_table(spark, "appliance_records", APPLIANCES),
        "generator_records": raw_table(spark, "generator_records", GENERATORS),
    }


def test_postal_codes_normalise_deduplicate_and_quarantine(spark):
    postal, quarantine = ld.load_postal_codes(_raw(spark)["postal_codes"])
    assert [r[0:3] for r in rows_of(postal)] == [("501", 'Holts"ville', "NY"), ("6077", "Staffordville", "CT")]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons.count("key conflict: postal code with different rows") == 2
    assert "missing field" in reasons and "postal code is not 1 to 5 digits" in reasons


def test_households_validate_and_split_utilities(spark):
    model = ld.load_model(_raw(spark))
    assert sorted(r["email"] for r in model["households"].collect()) == [
        "a@example.test", "b@example.test", "g@example.test"]
    assert rows_of(model["public_utilities"]) == [
        ("a@example.test", "electric"), ("a@example.test", "gas"), ("g@example.test", "liquid fuel")]
    q = model.quarantine.where(F.col("source_table") == "household_records")
    reasons = {json.loads(r["record"]).get("email", json.loads(r["record"]).get("entry")): r["reason"]
               for r in q.collect()}
    assert reasons["c@example.test"] == "unknown household type"
    assert reasons["d@example.test"] == "unknown postal code"
    assert reasons["e@example.test"] == "key conflict: email with different rows"
    assert reasons["f@example.test"] == "missing square footage"
    assert reasons["g@example.test"] == "unknown utility"
    assert q.where(F.col("reason").startswith("key conflict")).count() == 2


def test_appliances_route_roles_and_reject(spark):
    model = ld.load_model(_raw(spark))
    assert [(r[0], r[1], r[3]) for r in rows_of(model["appliance"])] == [
        ("a@example.test", 1, "Acme  Heat"), ("a@example.test", 2, "Borealis"), ("a@example.test", 3, "Borealis")]
    assert rows_of(model["heater"]) == [("a@example.test", 1, "solar")]
    assert [r[:2] for r in rows_of(model["air_conditioner"])] == [("a@example.test", 1)]
    assert [r[:2] for r in rows_of(model["heat_pump"])] == [("a@example.test", 3)]
    assert [r[:2] for r in rows_of(model["air_handler"])] == [("a@example.test", 1), ("a@example.test", 3)]
    assert [r[:2] for r in rows_of(model["water_heater"])] == [("a@example.test", 2)]
    reasons = {(json.loads(r["record"])["household_email"], json.loads(r["record"])["appliance_number"]): r["reason"]
               for r in model.quarantine.where(F.col("source_table") == "appliance_records").collect()}
    assert reasons[("a@example.test", 4)] == "heater with unknown energy source"
    assert reasons[("a@example.test", 5)] == "unknown manufacturer"
    assert reasons[("A@example.test", 1)] == "unknown household"
    assert reasons[("b@example.test", 2)] == "key conflict: appliance with different rows"


def test_generators_recode_and_reject(spark):
    model = ld.load_model(_raw(spark))
    assert rows_of(model["power_generation"]) == [
        ("b@example.test", 1, "wind turbine", 300, None), ("b@example.test", 2, "solar", 200, 12)]
    assert model.quarantine.where(F.col("source_table") == "generator_records").count() == 3


def test_quarantine_law_on_dirty_tables(spark, data_dir):
    """Per source table: distinct raw rows of loaded keys + quarantined rows = distinct raw rows."""
    raw = raw_src.read_bulk(spark, str(data_dir / "odd"))
    model = ld.load_model(raw)
    loaded_keys = {
        "household_records": (model["households"].select("email"), ["email"]),
        "appliance_records": (model["appliance"].select(F.col("email").alias("household_email"),
                                                        "appliance_number"), ld.APPLIANCE_KEY),
        "generator_records": (model["power_generation"].select(
            F.col("email").alias("household_email"), F.col("power_generator_number").alias("power_number")),
            ld.GENERATOR_KEY),
    }
    q = model.quarantine.where(F.col("reason") != "unknown utility")
    for table, (keys, cols) in loaded_keys.items():
        distinct = raw[table].distinct()
        loaded = distinct.join(keys, cols, "left_semi").count()
        quarantined = q.where(F.col("source_table") == table).count()
        assert loaded + quarantined == distinct.count(), table


def test_initial_load_runs_once_and_matches_the_lazy_model(spark, scratch, data_dir):
    raw_dir = str(data_dir / "sf0.001")
    first = {r["table_name"]: r["rows"] for r in ld.initial_load(spark, raw_dir, scratch).collect()}
    log = f"{scratch}/_commits/*"
    records = spark.read.parquet(log).count()
    second = {r["table_name"]: r["rows"] for r in ld.initial_load(spark, raw_dir, scratch).collect()}
    assert first == second and spark.read.parquet(log).count() == records
    lazy = ld.load_from_dir(spark, raw_dir)
    stored = ld.stored_model(spark, scratch)
    for name in ld.MODEL_TABLES:
        assert same_rows(lazy[name], stored[name]), name
        assert first[name] == lazy[name].count()


def test_initial_load_resumes_after_a_stop_without_duplicates(spark, scratch, data_dir):
    raw_dir = str(data_dir / "sf0.001")
    raw = raw_src.read_bulk(spark, raw_dir)
    store = TableStore(spark, scratch)
    # A run that stopped after its first two tables, plus a half-written folder it left behind.
    store.write("staging_postal", ld.resolve_postal_codes(raw["postal_codes"]))
    store.write("postal", ld.postal_from(store.read("staging_postal")))
    raw["household_records"].limit(3).write.parquet(f"{scratch}/tables/households/partial")
    counts = {r["table_name"]: r["rows"] for r in ld.initial_load(spark, raw_dir, scratch).collect()}
    lazy = ld.load_from_dir(spark, raw_dir)
    for name in ld.MODEL_TABLES:
        assert counts[name] == lazy[name].count(), name
        assert same_rows(ld.stored_model(spark, scratch)[name], lazy[name]), name


def test_delimited_files_read_like_the_parquet_tables(spark, scratch, data_dir):
    raw_dir = str(data_dir / "sf0.001")
    for name, sep in (("household_records", "\t"), ("postal_codes", ",")):
        table = raw_src.read_table(spark, raw_dir, name)
        folder = f"{scratch}/{name}"
        (table.write.option("header", True).option("sep", sep).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(folder))
        back = raw_src.read_delimited(spark, folder, name, sep)
        # Text files cannot tell an empty string from a missing value; compare with empties as nulls.
        blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                 for c, t in table.dtypes]
        assert same_rows(back.select(*blank), table.select(*blank)), name


def test_key_resolution_with_hot_keys(spark):
    # Made-up rows: one address repeats a third of all rows exactly, another repeats two different rows.
    hot = ("hot@example.test", "501", "house", 1200, 70, 72, "gas")
    pair = [("two@example.test", "501", "house", 900, 70, 72, "gas"),
            ("two@example.test", "501", "house", 901, 70, 72, "gas")]
    rest = [(f"u{i}@example.test", "501", "apartment", 500 + i, None, None, None) for i in range(200)]
    rows = [hot] * 150 + pair * 100 + rest
    raw = {**_raw(spark), "household_records": raw_table(spark, "household_records", rows)}
    model = ld.load_model(raw)
    emails = {r["email"] for r in model["households"].collect()}
    assert "hot@example.test" in emails and "two@example.test" not in emails and len(emails) == 201
    q = model.quarantine.where(F.col("source_table") == "household_records")
    assert q.count() == 2 and {r["reason"] for r in q.collect()} == {"key conflict: email with different rows"}
