"""Nearest codes with households, misspelled parents and household pages, against brute force and hand-written rows."""

import math
import random

from pyspark.sql import functions as F

from hearthgrid.plans import households as hh
from hearthgrid.plans import neighbourhood as nb
from tests.helpers import rows_of


def miles(a, b):
    (p, k), (q, m) = ((math.radians(x) for x in c) for c in (a, b))
    return 3959 * math.acos(max(-1, min(1, math.cos(p) * math.cos(q) * math.cos(m - k) + math.sin(p) * math.sin(q))))


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(2)
    points = {str(k + 1): (rng.uniform(30, 45), rng.uniform(-100, -80)) for k in range(60)}
    # Codes at both sides of the 180th meridian, at the poles, on one point, and far from all others.
    points |= {"900": (10.0, 179.9), "901": (10.0, -179.9), "902": (90.0, 0.0), "903": (89.9, 120.0), "904": (-90.0, 5.0), "905": points["7"], "91": points["7"]}
    points = {code: tuple(spark.range(1).select(*[F.lit(x).cast("float").cast("double") for x in p]).first()) for code, p in points.items()}
    lived = {code: k % 3 for k, code in enumerate(points) if k % 3}
    postal = spark.createDataFrame([(c, *p) for c, p in points.items()], "postal_code string, latitude float, longitude float")
    homes = spark.createDataFrame([(c,) for c, n in lived.items() for _ in range(n)], "postal_code string")
    want = []
    for centre, place in points.items():
        near = sorted((0.0 if b == centre else round(miles(place, points[b]), 2), int(b)) for b in lived)[:5]
        want += [(centre, k, str(b), d, lived[str(b)]) for k, (d, b) in enumerate(near, 1)]
    assert rows_of(nb.nearest_households(postal, homes, 5)) == sorted(want, key=lambda r: tuple((False, str(x)) for x in r))
    assert nb.nearest_households(postal, homes.limit(1), 5).count() == len(points)
    assert nb.nearest_households(postal, homes.limit(0), 5).count() == 0


def one_error(a, b):
    if a == b:
        return False
    letters = set(b) | set(a)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in edits


def test_household_pages_of_some_households(spark):
    tables = {"appliance": spark.createDataFrame([("a", 2, "AirHandler", "M", None), ("b", 1, "WaterHeater", "N", "Z")],
                                                 "email string, appliance_number int, appliance_type string, manufacturer string, model_name string"),
              "power_generation": spark.createDataFrame([("a", 1, "solar", 300, None)], "email string, power_generator_number int, type string, monthly_kwh int, storage_kwh int")}
    emails = spark.createDataFrame([("a",), ("a",), ("nobody",)], "email string")
    assert rows_of(hh.household_pages(tables, emails)) == [("a", "appliance", 2, "AirHandler", "M", None, None, None), ("a", "generator", 1, "solar", None, None, 300, None)]
