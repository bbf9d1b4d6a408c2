"""All forms applied in one run: the counts of every table, what stays open, and reruns."""

from datetime import datetime

from pyspark.sql import functions as F

from hearthgrid.plans import households as hh
from hearthgrid.plans import intake
from hearthgrid.plans import load as ld
from hearthgrid.sources.store import TableStore
from tests.helpers import raw_table, rows_of


def test_all_forms_change_the_tables_once(spark, scratch, data_dir):
    ld.initial_load(spark, str(data_dir / "sf0.001"), scratch)
    store = TableStore(spark, scratch)
    before = store.commits()
    code, maker = store.read("postal").first()["postal_code"], store.read("manufacturer").first()["manufacturer"]
    loaded = store.read("heat_pump").orderBy("email", "appliance_number").first()
    # Made-up submissions: one household gets and loses its only appliance, one has a generator only, one is complete.
    ts = datetime(2026, 1, 1)
    off, on = (False,) * 4, (True, False, False, False)
    homes = raw_table(spark, "household_forms", [
        (1, ts, "bare@x.test", code, "house", "900", "70", False, "72", False, *off),
        (2, ts, "sun@x.test", code, "house", "900", "70", False, "72", False, *off),
        (3, ts, "full@x.test", code, "house", "900", "70", False, "72", False, *on)])
    heater = (maker, "Z", "1000", None, False, None, False, None, False, None, None, "gas", "40.5", "120")
    items = raw_table(spark, "appliance_forms", [(1, ts, "bare@x.test", "WaterHeater", *heater), (2, ts, "full@x.test", "WaterHeater", *heater)])
    sources = raw_table(spark, "generator_forms", [(1, ts, "sun@x.test", "solar", "300", "12")])
    removals = raw_table(spark, "removal_forms", [
        (1, ts, "bare@x.test", "appliance", 1), (1, ts, "bare@x.test", "appliance", 1), (2, ts, "bare@x.test", "appliance", 1),
        (3, ts, loaded["email"], "appliance", loaded["appliance_number"]), (4, ts, "nobody@x.test", "generator", 1)])

    changes = {r["table_name"]: (r["added"], r["removed"]) for r in
               intake.process_submissions(spark, scratch, homes, items, sources, removals).collect()}
    assert list(changes) == list(ld.MODEL_TABLES)
    assert changes["households"] == (3, 0) and changes["public_utilities"] == (1, 0) and changes["power_generation"] == (1, 0)
    assert changes["appliance"] == (2, 2) and changes["water_heater"] == (2, 1)
    assert changes["air_handler"] == (0, 1) and changes["heat_pump"] == (0, 1) and changes["postal"] == (0, 0)
    after = TableStore(spark, scratch).commits()
    assert all(after[n] == before[n] + changes[n][0] - changes[n][1] == store_rows(spark, scratch, n) for n in ld.MODEL_TABLES)

    submitted = TableStore(spark, scratch).read(intake.SUBMITTED["household"]).where(F.col("status") == intake.ACCEPTED)
    assert rows_of(hh.open_registrations(ld.stored_model(spark, scratch), submitted)) == [
        ("bare@x.test", 1, True, True), ("sun@x.test", 2, True, False)]
    rejected = TableStore(spark, scratch).read(intake.DECISIONS).where("status = 'rejected'")
    assert rows_of(rejected.select("form", "seq", "reason")) == [("removal", 4, "nothing to remove")]

    again = intake.process_submissions(spark, scratch, homes, items, sources, removals).collect()
    assert all((r["added"], r["removed"]) == (0, 0) and r["rows_after"] == after[r["table_name"]] for r in again)


def store_rows(spark, root, name):
    return TableStore(spark, root).read(name).count()


def _tables(spark, **rows):
    names = ("postal_codes", "manufacturers", "household_records", "appliance_records", "generator_records")
    return {name: raw_table(spark, name, rows.get(name, [])) for name in names}
