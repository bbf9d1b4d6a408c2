"""Large tables stay where they are when submitted forms and removed items are matched with them."""

from datetime import datetime

from pyspark.sql import functions as F

from hearthgrid.operators.keys import resolve_in_place, resolve_keys
from hearthgrid.plans import intake
from hearthgrid.plans import neighbourhood as nb
from hearthgrid.sources import store as st
from tests.helpers import bytes_moved, raw_table, rows_of


def _items(spark, rows):
    return spark.range(rows).select(F.format_string("home%d@x.test", "id").alias("email"), F.lit(1).alias("appliance_number"),
                                    F.repeat(F.lit("long model name "), 10).alias("model_name"))


def test_rows_without_removed_items_stay_in_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(st, "MAX_BROADCAST_ITEMS", 0)
    store, items = st.TableStore(spark, scratch), _items(spark, 5000)
    store.write("appliance", items)
    gone = items.limit(3).select(F.lit("appliance").alias("target"), "email", F.col("appliance_number").alias("number"))
    store.append({}, gone.unionByName(gone))
    assert store.commits()["appliance"] == 4997
    store.append({"appliance": items.limit(1)})  # a number that is given again
    assert store.read("appliance").count() == 4998
    assert bytes_moved(store.read("appliance")) < 20_000


def test_only_recurring_forms_move(spark):
    # Made-up removal requests; two of them were delivered again.
    rows = [(k, datetime(2026, 1, 1), f"home{k}@x.test" * 20, "appliance", 1) for k in range(3000)] + [(None, None, "a@x.test", "appliance", 1)] * 2
    forms = raw_table(spark, "removal_forms", [*rows, *rows[:2]])
    assert rows_of(intake.distinct_forms(forms)) == rows_of(spark.createDataFrame(rows[:-1], forms.schema))
    assert bytes_moved(intake.distinct_forms(forms)) < 300_000


def test_only_the_submitting_households_are_looked_up(spark):
    # Made-up generator forms of two households.
    forms = raw_table(spark, "generator_forms", [(k, datetime(2026, 1, 1), f"home{k}@x.test", "solar", "300", "12") for k in (7, 9, 100_000)])
    homes = _items(spark, 20_000).select("email")
    checked = intake.validate_generators(forms, homes)
    assert rows_of(checked.select("seq", "reason")) == [(100000, "unknown household"), (7, None), (9, None)]
    assert bytes_moved(checked) < 20_000


def test_few_removed_items_move_few_rows(spark, scratch):
    store, items = st.TableStore(spark, scratch), _items(spark, 5000)
    store.write("appliance", items)
    gone = items.limit(3).select(F.lit("appliance").alias("target"), "email", F.col("appliance_number").alias("number"))
    assert rows_of(store.named_rows(gone)) == [("appliance",)] * 3
    assert bytes_moved(store.named_rows(gone)) < 20_000


def test_only_keys_of_sound_rows_move_when_tables_are_resolved(spark):
    items = _items(spark, 10_000)
    again = items.limit(3)  # one of these is an exact repeat, two are different rows of their key
    rows = items.unionByName(again.withColumn("model_name", F.when(F.col("email") == "home0@x.test", F.col("model_name")))).unionByName(
        spark.createDataFrame([(None, 1, "a"), ("x@x.test", None, "b")], "email string, appliance_number int, model_name string"))
    homes = items.select("email").where("email <> 'home77@x.test'")
    found = resolve_in_place(rows, ["email", "appliance_number"], ["model_name"], homes)
    plain = resolve_keys(rows, ["email", "appliance_number"], ["model_name"]).join(homes.withColumn("has_parent", F.lit(True)), "email", "left")
    assert rows_of(found.select(plain.columns)) == rows_of(plain)
    assert rows_of(found.where("conflict OR has_parent IS NULL").select("email")) == [("home1@x.test",), ("home2@x.test",), ("home77@x.test",)]
    assert bytes_moved(found) < bytes_moved(plain) * 0.7


def test_sums_around_a_code_move_once(spark):
    # 40 codes side by side, each with 25 homes of different capacities.
    postal = spark.range(40).select(F.col("id").cast("string").alias("postal_code"), (40 + F.col("id") / 1000).cast("float").alias("latitude"),
                                    F.lit(-100.0).cast("float").alias("longitude"))
    homes = spark.range(1000).select(F.format_string("home%d@x.test", "id").alias("email"), (F.col("id") % 40).cast("string").alias("postal_code"),
                                     F.when(F.col("id") >= 0, "house").alias("household_type"))
    items = spark.range(1000).select(F.format_string("home%d@x.test", "id").alias("email"), F.col("id").cast("int").alias("btu_rating"))
    report = nb.compare_with_neighbours({"postal": postal, "households": homes, "appliance": items}, 25)
    assert rows_of(report.where("btu IN (0, 999)").select("btu", "peers", "peers_below", "peers_equal", "avg_peer_btu")) == [(0, 999, 0, 0, 500.0), (999, 999, 999, 0, 499.0)]
    assert bytes_moved(report) < 4_000_000
