"""Intake validation, numbering and removals against a row-by-row replay."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hearthgrid import jobs
from hearthgrid.plans import intake
from hearthgrid.sources import raw as raw_src
from tests.helpers import raw_table, rows_of


def _int_text(s):
    if s is None:
        return None
    t = s.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _replay_households(forms, registered, codes):
    """Judge forms one by one in seq order, as a single-threaded service would."""
    status, taken = {}, set(registered)
    for f in sorted({f["seq"]: f for f in forms}.values(), key=lambda f: f["seq"]):
        postal = f["postal"]
        pc = None if postal is None else postal.strip().lstrip("0")
        if f["email"] in taken:
            s = "email_exists"
        elif pc not in codes:
            s = "unknown_postal"
        elif _int_text(f["square_footage"]) is None:
            s = "bad_square_footage"
        elif (not f["no_heat"] and _int_text(f["thermostat_heating"]) is None) or \
                (not f["no_cooling"] and _int_text(f["thermostat_cooling"]) is None):
            s = "bad_temperature"
        else:
            s = "accepted"
            taken.add(f["email"])
        status[f["seq"]] = s
    return status


@pytest.mark.parametrize("data_set", ["odd", "sf0.001"])
def test_household_validation_equals_a_row_by_row_replay(spark, data_dir, data_set):
    raw = str(data_dir / data_set)
    t = jobs._model(spark, raw).tables
    forms = raw_src.read_table(spark, raw, "household_forms")
    got = {r["seq"]: r["status"] for r in intake.validate_households(forms, t["households"], t["postal"]).collect()}
    want = _replay_households([r.asDict() for r in forms.collect()],
                              {r[0] for r in t["households"].select("email").collect()},
                              {r[0] for r in t["postal"].select("postal_code").collect()})
    assert got == want


def _form(seq, email, **kw):
    base = dict(seq=seq, submitted_at=datetime(2026, 1, 1), email=email, appliance_type="AirHandler",
                manufacturer="M", model_name="", btu="1000", fan_rpm="900", air_conditioner=False, eer=None,
                heater=False, energy_source_air=None, heat_pump=False, seer=None, hspf=None,
                energy_source_water=None, tank_size=None, temperature=None)
    base.update(kw)
    return tuple(base[f.name] for f in raw_src.SCHEMAS["appliance_forms"].fields)


def test_appliances_are_numbered_after_existing_ones(spark):
    # Made-up submissions of invented households.
    forms = raw_table(spark, "appliance_forms", [
        _form(5, "a@x.test"), _form(3, "a@x.test", btu=" +2000 "), _form(3, "a@x.test", btu=" +2000 "),
        _form(4, "a@x.test", btu="1,000"), _form(9, "b@x.test", appliance_type="WaterHeater", fan_rpm=None,
                                                  tank_size="40.5", energy_source_water="gas", temperature=""),
        _form(10, "b@x.test", appliance_type="WaterHeater", fan_rpm=None, tank_size="40.5",
              energy_source_water="propane"),
        _form(11, "c@x.test"), _form(12, "a@x.test", heater=True, energy_source_air="solar", model_name="Z"),
        _form(13, "a@x.test", heat_pump=True, seer="16.25", hspf=""),
    ])
    known = spark.createDataFrame([("a@x.test",), ("b@x.test",)], "email string")
    existing = spark.createDataFrame([("a@x.test", 1), ("a@x.test", 3)], "email string, appliance_number int")
    validated = intake.validate_appliances(forms, known, spark.createDataFrame([("M",)], "manufacturer string"))
    reasons = {r["seq"]: r["reason"] for r in validated.collect()}
    assert reasons == {3: None, 4: "btu is not an integer", 5: None, 9: None,
                       10: "unknown water heater energy source", 11: "unknown household", 12: None,
                       13: "seer or hspf is not a decimal"}
    numbered = intake.number_appliances(validated, existing)
    rows = {r["seq"]: (r["email"], r["appliance_number"], r["btu_rating"], r["model_name"])
            for r in intake.appliance_rows(numbered).collect()}
    assert rows == {3: ("a@x.test", 4, 2000, None), 5: ("a@x.test", 5, 1000, None), 9: ("b@x.test", 1, 1000, None),
                    12: ("a@x.test", 6, 1000, "Z")}
    sub = {r["seq"]: r for r in intake.appliance_subtype_rows(numbered).collect()}
    assert sub[12]["is_heater"] and sub[12]["heater_energy_source"] == "solar" and sub[12]["fan_rpm"] == 900
    assert sub[9]["tank_gallons"] == 40.5 and sub[9]["temperature_setting"] is None and sub[9]["fan_rpm"] is None
    assert not sub[9]["is_heater"] and sub[9]["water_energy_source"] == "gas"


def test_generators_and_removals(spark):
    ts = datetime(2026, 1, 2)
    # Made-up generator submissions and removal requests.
    forms = raw_table(spark, "generator_forms", [
        (1, ts, "a@x.test", "solar", " 300 ", ""), (2, ts, "a@x.test", "wind turbine", "200", " 12 "),
        (3, ts, "a@x.test", "hydro", "200", ""), (4, ts, "a@x.test", "solar", "1.5", ""),
        (5, ts, "a@x.test", "solar", "100", "abc")])
    known = spark.createDataFrame([("a@x.test",)], "email string")
    existing = spark.createDataFrame([("a@x.test", 2)], "email string, power_generator_number int")
    rows = rows_of(intake.generator_rows(intake.validate_generators(forms, known), existing))
    assert rows == [(1, "a@x.test", 3, "solar", 300, None), (2, "a@x.test", 4, "wind turbine", 200, 12)]
    removals = raw_table(spark, "removal_forms", [
        (1, ts, "a@x.test", "appliance", 1), (2, ts, "a@x.test", "appliance", 1), (2, ts, "a@x.test", "appliance", 1),
        (3, ts, "a@x.test", "generator", 2), (4, ts, "a@x.test", "generator", 9), (5, ts, "b@x.test", "appliance", 1)])
    tables = {
        "appliance": spark.createDataFrame([("a@x.test", 1, "m", "M", 1, "AirHandler"),
                                            ("a@x.test", 2, "m", "M", 1, "WaterHeater")],
                                           "email string, appliance_number int, model_name string, "
                                           "manufacturer string, btu_rating int, appliance_type string"),
        "air_handler": spark.createDataFrame([("a@x.test", 1, 900)], "email string, appliance_number int, fan_rpm int"),
        "air_conditioner": spark.createDataFrame([("a@x.test", 1, 9.5)], "email string, appliance_number int, eer float"),
        "heater": spark.createDataFrame([], "email string, appliance_number int, energy_source string"),
        "heat_pump": spark.createDataFrame([], "email string, appliance_number int, seer float, hspf float"),
        "water_heater": spark.createDataFrame([("a@x.test", 2, "m", "M", 40.0, None, "gas")],
                                              "email string, appliance_number int, model_name string, "
                                              "manufacturer string, tank_gallons float, temperature_setting int, "
                                              "energy_source string"),
        "power_generation": existing.withColumn("type", F.lit("solar")),
    }
    removed = intake.removed_items(removals, tables["appliance"], tables["power_generation"])
    assert rows_of(removed) == [("appliance", "a@x.test", 1), ("generator", "a@x.test", 2)]
    after = intake.apply_removals(tables, removed)
    assert after["air_handler"].count() == 0 and after["air_conditioner"].count() == 0
    assert after["appliance"].count() == 1 and after["water_heater"].count() == 1
    assert after["power_generation"].count() == 0
    again = intake.removed_items(removals, after["appliance"], after["power_generation"])
    assert again.count() == 0


def test_household_validation_with_a_hot_email(spark):
    # Made-up submissions: a third of all forms come from one address, most of them invalid at first.
    ts = datetime(2026, 1, 1)
    forms = []
    for seq in range(300):
        email = "hot@x.test" if seq % 3 == 0 else f"u{seq % 40}@x.test"
        size = "abc" if (seq < 150 and email == "hot@x.test") or seq % 7 == 0 else str(500 + seq)
        postal = "9" if seq % 11 == 0 else "501"
        forms.append((seq, ts, email, postal, "house", size, "70", False, "72", False, True, False, False, False))
    df = raw_table(spark, "household_forms", forms + forms[:20])
    households = spark.createDataFrame([("u1@x.test", "501")], "email string, postal_code string")
    postal = spark.createDataFrame([("501",)], "postal_code string")
    got = {r["seq"]: r["status"] for r in intake.validate_households(df, households, postal).collect()}
    want = _replay_households([r.asDict() for r in df.collect()], {"u1@x.test"}, {"501"})
    assert got == want
    assert sum(1 for s in got.values() if s == "accepted") == len({f[2] for f in forms if got[f[0]] == "accepted"})


def test_removals_committed_to_the_store_are_not_repeated(spark, scratch, data_dir):
    from hearthgrid.plans import load as ld

    raw_dir = str(data_dir / "sf0.001")
    ld.initial_load(spark, raw_dir, scratch)
    before = ld.stored_model(spark, scratch)
    counts = {n: before[n].count() for n in ld.MODEL_TABLES}
    forms = raw_src.read_table(spark, raw_dir, "removal_forms")
    removed = intake.commit_removals(spark, scratch, forms)
    apps = removed.where(F.col("target") == "appliance").count()
    gens = removed.where(F.col("target") == "generator").count()
    after = ld.stored_model(spark, scratch)
    assert apps > 0 and after["appliance"].count() == counts["appliance"] - apps
    assert after["power_generation"].count() == counts["power_generation"] - gens
    gone = removed.where(F.col("target") == "appliance").select("email", F.col("number").alias("appliance_number"))
    for name in ("air_handler", "air_conditioner", "heater", "heat_pump", "water_heater"):
        assert after[name].join(gone, ["email", "appliance_number"], "left_semi").isEmpty(), name
    assert intake.commit_removals(spark, scratch, forms).count() == 0
