"""Queries without reference SQL: postal areas against a graph search, documents, the report refresh."""

import json
from collections import defaultdict

from hearthgrid import jobs
from tests.oracle import duck

DISTANCE = """CASE WHEN p1.postal_code = p2.postal_code THEN 0.0 ELSE 3959 * acos(greatest(-1.0, least(1.0,
    cos(radians(p1.latitude::DOUBLE)) * cos(radians(p2.latitude::DOUBLE))
      * cos(radians(p2.longitude::DOUBLE) - radians(p1.longitude::DOUBLE))
    + sin(radians(p1.latitude::DOUBLE)) * sin(radians(p2.latitude::DOUBLE))))) END"""


def test_postal_areas_equal_a_graph_search_over_all_pairs(spark, data_dir):
    raw = str(data_dir / "odd")
    postal = jobs.load_postal_codes(spark, raw).toPandas()
    con = duck(raw)
    con.register("postal", postal)
    pairs = con.sql(f"SELECT p1.postal_code, p2.postal_code FROM postal p1, postal p2 WHERE {DISTANCE} <= 10"
                    ).fetchall()
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    want = {}
    for code in postal["postal_code"]:
        if code in want:
            continue
        seen, todo = {code}, [code]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        smallest = min(seen, key=int)
        for m in seen:
            want[m] = (smallest, len(seen))
    got = {r["postal_code"]: (r["component"], r["component_size"]) for r in jobs.postal_components(spark, raw).collect()}
    assert got == want


def test_documents_carry_their_labels(spark, data_dir):
    raw = str(data_dir / "sf0.001")
    (hc,) = jobs.heating_cooling_report_json(spark, raw).collect()
    doc = json.loads(hc["document"])
    assert set(doc) == {"Heater", "Air Conditioner", "Heat Pump"} and len(doc["Heat Pump"]) == 6
    assert all("Average HSPF" in row for row in doc["Heat Pump"])
    (dash,) = jobs.off_grid_dashboard(spark, raw).collect()
    doc = json.loads(dash["document"])
    assert set(doc) == {"most_off_grid", "average_battery", "generation_type_percents", "household_type_percents",
                        "water_tank_sizes", "appliance_stats"}
    assert set(doc["water_tank_sizes"]) == {"Off Grid Households", "On Grid Households"}
    for row in jobs.radius_report_json(spark, raw).collect():
        values = json.loads(row["document"])
        assert values["Radius"] == jobs.RADIUS_ONE and None not in values.values()


def test_report_refresh_writes_every_menu_report(spark, data_dir):
    raw = str(data_dir / "sf0.001")
    written = {r["report_name"]: r["rows"] for r in jobs.report_refresh(spark, raw).collect()}
    assert written["top_manufacturers"] == jobs.top_manufacturers(spark, raw).count()
    assert written["radius_report_batch"] == jobs.radius_report_batch(spark, raw).count()
    assert len(written) == 12
