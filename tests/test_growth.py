"""Growth of the registry by day, and the report figures that forms change."""

from datetime import date, datetime

from hearthgrid import jobs
from hearthgrid.plans import growth, refresh
from hearthgrid.sources.store import TableStore
from tests.helpers import raw_table, rows_of


def test_days_of_a_few_known_forms(spark):
    # Made-up forms: a day without any, a rejected one on the last day, and an item that is asked away twice.
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    house = lambda seq, time: (seq, time, f"h{seq}@x.test", *[None] * 11)
    forms = {"household": raw_table(spark, "household_forms", [house(1, at(2, 23)), house(1, at(2, 23)), house(2, at(5))]),
             "appliance": raw_table(spark, "appliance_forms", [(1, at(2), "h1@x.test", *[None] * 15)]),
             "generator": raw_table(spark, "generator_forms", []),
             "removal": raw_table(spark, "removal_forms", [(7, at(3), "h1@x.test", "appliance", 1), (6, at(4), "h1@x.test", "appliance", 1),
                                                           (8, at(4), "old@x.test", "generator", 2)])}
    said = [("household", 1, "accepted"), ("household", 2, "unknown_postal"), ("appliance", 1, "accepted"),
            *[("removal", n, "accepted") for n in (6, 7, 8)]]
    decisions = spark.createDataFrame(said, "form string, seq long, status string")
    loaded = {"households": 10, "appliances": 20, "generators": 5}
    got = growth.registry_growth(forms, decisions, loaded)
    assert rows_of(got) == [(date(2026, 1, 2), 1, 1, 0, 0, 0, 11, 21, 5), (date(2026, 1, 3), 0, 0, 0, 0, 0, 11, 21, 5),
                            (date(2026, 1, 4), 0, 0, 1, 0, 1, 11, 20, 4), (date(2026, 1, 5), 0, 0, 0, 0, 0, 11, 20, 4)]
    assert growth.registry_growth({k: f.limit(0) for k, f in forms.items()}, decisions, loaded).isEmpty()


def test_last_day_has_the_tables_numbers(spark, data_dir):
    raw = str(data_dir / "odd")
    last = max(jobs.registry_growth(spark, raw).collect(), key=lambda r: r["day"])
    after = {r["table_name"]: r["rows_after"] for r in jobs.process_submissions(spark, raw).collect()}
    assert (last["households"], last["appliances"], last["generators"]) == (after["households"], after["appliance"], after["power_generation"])


def test_changed_figures(spark):
    schema = "report string, label string, measure string, value double"
    old = spark.createDataFrame([("r", None, "n", 1.0), ("r", "a", "n", 2.0), ("r", "b", "n", None), ("r", "gone", "n", 3.0)], schema)
    new = spark.createDataFrame([("r", None, "n", 4.0), ("r", "a", "n", 2.0), ("r", "b", "n", None), ("r", "c", "n", 5.0), ("r", "d", "n", None)], schema)
    assert rows_of(refresh.changed_figures(old, new)) == [("r", "c", "n", None, 5.0), ("r", "gone", "n", 3.0, None), ("r", None, "n", 1.0, 4.0)]


def test_reports_are_updated_once(spark, data_dir):
    raw = str(data_dir / "odd")
    changes = rows_of(jobs.update_reports(spark, raw))
    tables = jobs.load_tables(spark, raw)
    counts = {r["manufacturer"]: r for r in jobs.manufacturer_appliance_counts_all(spark, raw).collect()}
    mine = [r for r in changes if r[0] == "manufacturer_appliance_counts_all"]
    assert mine and all(r[3] == (counts[r[1]][r[2]] if r[1] in counts else None) for r in mine)
    assert len({r[:3] for r in changes}) == len(changes)
    assert rows_of(jobs.update_reports(spark, raw)) == changes
    assert refresh.changed_figures(refresh.report_figures(tables), TableStore(spark, f"{jobs.store_root(spark, raw)}/figures").read("figures")).isEmpty()
