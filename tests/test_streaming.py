"""Streams change the stored tables that reports read, once, and give the same rows as a batch run."""

from datetime import datetime

import pytest
from hearthgrid.plans import intake
from hearthgrid.plans import load as ld
from hearthgrid.sources.store import REMOVED, TableStore
from hearthgrid.streaming import intake as st
from tests.helpers import raw_table, rows_of

TS = datetime(2026, 1, 1)


def home(seq, email, postal="501", size="1000", heat="70", no_heat=False):
    return (seq, TS, email, postal, "house", size, heat, no_heat, "72", False, seq % 2 == 0, seq % 2 == 0, False, False)


def item(seq, email, btu="1000"):
    return (seq, TS, email, "AirHandler", "M", "", btu, "900", True, "9.5", False, None, False, *(None,) * 5)


# Made-up forms in landing files; some are delivered again in a later file.
HOMES = [[home(1, "n1@x.test", size="abc"), home(2, "n1@x.test"), home(3, "old@x.test")],
         [home(4, "n1@x.test"), home(5, "n2@x.test", postal="99999"), home(7, "n2@x.test", heat="", no_heat=True)],
         [home(2, "n1@x.test"), home(8, "n3@x.test", heat="warm")]]
ITEMS = [[item(1, "old@x.test"), item(2, "old@x.test", btu="x")], [item(3, "old@x.test"), item(1, "old@x.test"), item(4, "n2@x.test")]]
REMOVALS = [[(1, TS, "old@x.test", "appliance", 1), (2, TS, "old@x.test", "generator", 4)],
            [(1, TS, "old@x.test", "appliance", 1), (3, TS, "old@x.test", "appliance", 4), (4, TS, "old@x.test", "appliance", 9)]]


@pytest.fixture()
def root(spark, scratch):
    """A store with one household that has two air handlers and a generator."""
    air = lambda n: ("old@x.test", n, "M", None, 900, "air_handler", 800, "heater,heatpump", None, 9.5, 8.5, "gas", None, None)
    rows = {"postal_codes": [("501", "A", "S", 1.0, 1.0)], "manufacturers": [("M",)],
            "household_records": [("old@x.test", "501", "house", 900, 70, 70, "gas")],
            "appliance_records": [air(1), air(2)], "generator_records": [("old@x.test", 4, "solar", 300, None)]}
    ld.load_once(spark, {name: raw_table(spark, name, some) for name, some in rows.items()}, f"{scratch}/store")
    return f"{scratch}/store"


def land(spark, folder, kind, files):
    for rows in files:
        raw_table(spark, f"{kind}_forms", rows).coalesce(1).write.mode("append").parquet(f"{folder}/{kind}")
    return f"{folder}/{kind}"


def test_streamed_removals_take_items_out_of_all_tables(spark, scratch, root):
    st.run(spark, "appliance", land(spark, scratch, "appliance", ITEMS[:1] + [[item(3, "old@x.test")]]), root)
    st.run(spark, "removal", land(spark, scratch, "removal", REMOVALS), root)
    store = TableStore(spark, root)
    assert rows_of(store.read(REMOVED)) == [("appliance", "old@x.test", 1), ("appliance", "old@x.test", 4), ("generator", "old@x.test", 4)]
    left = {name: [r["appliance_number"] for r in store.read(name).orderBy("appliance_number").collect()]
            for name in ("appliance", "air_handler", "air_conditioner", "heater", "heat_pump", "water_heater")}
    assert left == {"appliance": [2, 3], "air_handler": [2, 3], "air_conditioner": [3], "heater": [2], "heat_pump": [2], "water_heater": []}
    assert store.read("power_generation").isEmpty()
    assert all(store.commits()[name] == store.read(name).count() for name in ld.MODEL_TABLES)

    # A number that is given again belongs to the new item, and requests that come again leave it alone.
    intake.commit_submissions(spark, root, appliances=raw_table(spark, "appliance_forms", [item(9, "old@x.test", btu="77")]))
    assert rows_of(TableStore(spark, root).read("appliance").select("appliance_number", "btu_rating")) == [(2, 900), (3, 1000), (4, 77)]
    intake.commit_removals(spark, root, raw_table(spark, "removal_forms", sum(REMOVALS, [])))
    assert TableStore(spark, root).read("appliance").count() == 3
