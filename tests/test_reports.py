"""Reports: fan-out semantics against brute-force versions, and the laws between reports."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthgrid import jobs
from tests.helpers import close

# A made-up model: invented e-mail addresses, codes and makers.
POSTAL = [("1", "A", "S1", 40.0, -75.0), ("2", "B", "S1", 40.1, -75.1), ("3", "C", "S2", 40.3, -75.0),
          ("4", "D", "S2", 45.0, -70.0), ("5", "E", "S3", 10.0, 10.0)]
HOUSEHOLDS = [("h1@x.test", "1", "house", 1000, 70, 72), ("h2@x.test", "1", "apartment", 801, None, 75),
              ("h3@x.test", "2", "house", 1500, 65, None), ("h4@x.test", "3", "tiny house", 400, 68, 70),
              ("h5@x.test", "4", "townhome", 900, 60, 70), ("h6@x.test", "2", "condominium", 700, 71, 71)]
UTILITIES = [("h1@x.test", "electric"), ("h1@x.test", "liquid fuel"), ("h3@x.test", "steam"), ("h5@x.test", "gas")]
APPLIANCE = [("h1@x.test", 1, "Pro 1", "M", 10000, "WaterHeater"), ("h1@x.test", 2, None, "M", 20000, "AirHandler"),
             ("h1@x.test", 3, "x", "N", 31000, "AirHandler"), ("h2@x.test", 1, "PRO", "N", 5000, "WaterHeater"),
             ("h2@x.test", 2, "y", "N", 7000, "WaterHeater"), ("h4@x.test", 1, "z", "Prod", 9000, "AirHandler"),
             ("h6@x.test", 1, "z", "M", 12000, "AirHandler")]
WATER = [("h1@x.test", 1, "Pro 1", "M", 40.5, 120, "gas"), ("h2@x.test", 1, "PRO", "N", 50.0, None, "electric"),
         ("h2@x.test", 2, "y", "N", 41.5, 130, "gas")]
AIR = [("h1@x.test", 2, 1000), ("h1@x.test", 3, 1300), ("h4@x.test", 1, 900), ("h6@x.test", 1, 1100)]
AC = [("h1@x.test", 2, 10.0), ("h4@x.test", 1, 12.5)]
HEATER = [("h1@x.test", 2, "gas"), ("h1@x.test", 3, "electric"), ("h6@x.test", 1, "solar")]
HP = [("h1@x.test", 3, 16.0, 9.5)]
GENERATION = [("h2@x.test", 1, "solar", 300, 10), ("h2@x.test", 2, "wind turbine", 200, None),
              ("h4@x.test", 1, "wind turbine", 150, 5), ("h6@x.test", 1, "solar", 100, None),
              ("h1@x.test", 1, "solar", 50, 1)]


@pytest.fixture(scope="module")
def model(spark):
    mk = spark.createDataFrame
    return {
        "postal": mk(POSTAL, "postal_code string, city string, state string, latitude float, longitude float"),
        "households": mk(HOUSEHOLDS, "email string, postal_code string, household_type string, square_footage int, "
                                     "heating int, cooling int"),
        "public_utilities": mk(UTILITIES, "email string, utility string"),
        "appliance": mk(APPLIANCE, "email string, appliance_number int, model_name string, manufacturer string, "
                                   "btu_rating int, appliance_type string"),
        "water_heater": mk(WATER, "email string, appliance_number int, model_name string, manufacturer string, "
                                  "tank_gallons float, temperature_setting int, energy_source string"),
        "air_handler": mk(AIR, "email string, appliance_number int, fan_rpm int"),
        "air_conditioner": mk(AC, "email string, appliance_number int, eer float"),
        "heater": mk(HEATER, "email string, appliance_number int, energy_source string"),
        "heat_pump": mk(HP, "email string, appliance_number int, seer float, hspf float"),
        "power_generation": mk(GENERATION, "email string, power_generator_number int, type string, "
                                           "monthly_kwh int, storage_kwh int"),
        "manufacturer": mk([("M",), ("N",), ("Prod",)], "manufacturer string"),
    }


def _pd(df):
    return df.toPandas()


def _j(model):
    """The water-heater report's J rows, built literally with pandas joins."""
    h = _pd(model["households"]).merge(_pd(model["postal"])[["postal_code", "state"]], on="postal_code")
    w = _pd(model["water_heater"]).rename(columns={"appliance_number": "wn"})
    a = _pd(model["appliance"]).rename(columns={"appliance_number": "an"})
    return h.merge(w, on="email", how="left").merge(a, on="email", how="left")


def _round_half_up(x, d=0):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def test_approximate_reports_stay_within_their_bounds(spark, data_dir):
    raw = str(data_dir / "odd")
    t = jobs._model(spark, raw).tables
    n = t["appliance"].count()
    exact = {r[0]: r[1] for r in t["appliance"].groupBy("manufacturer").count().collect()}
    approx = {r[0]: r[1] for r in jobs.top_manufacturers_approx(spark, raw).collect()}
    for maker, count in exact.items():
        if count >= 0.011 * n:
            assert maker in approx
        if count < 0.009 * n:
            assert maker not in approx
        if maker in approx:
            assert abs(approx[maker] - count) <= 0.001 * n
    truth = {r[0]: r[1] for r in spark.read.parquet(f"{raw}/household_records.parquet")
             .select("email", F.regexp_replace(F.regexp_replace("postal_code", r"^\s+|\s+$", ""), "^0+", "")
                     .alias("postal_code"))
             .join(t["postal"], "postal_code").groupBy("state").agg(F.count_distinct("email")).collect()}
    est = {r[0]: r[1] for r in jobs.households_by_state_approx(spark, raw).collect()}
    assert set(truth) == set(est)
    assert all(abs(est[s] - truth[s]) <= 0.05 * truth[s] for s in truth)
