"""Fixed value domains of the registry, in declared order.

Reports that sort or break ties by a domain use the position in these
tuples (the ordinal, from 1), not alphabetical order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Household types, in declared order.
HOUSEHOLD_TYPES = ("house", "apartment", "townhome", "condominium", "modular home", "tiny house")
# Public utilities, in declared order.
UTILITIES = ("electric", "gas", "steam", "liquid fuel")
# Appliance supertypes.
APPLIANCE_TYPES = ("AirHandler", "WaterHeater")
# Energy sources of a heater.
HEATER_SOURCES = ("electric", "gas", "solar")
# Energy sources of a water heater.
WATER_HEATER_SOURCES = ("electric", "fuel oil", "gas", "heat pump")
# Power generation types.
GENERATION_TYPES = ("solar", "wind turbine")

# Spellings used by the raw appliance and generator files, mapped to the model values.
RAW_APPLIANCE_TYPES = {"air_handler": "AirHandler", "water_heater": "WaterHeater"}
RAW_HEATER_SOURCES = {"electric": "electric", "gas": "gas", "thermosolar": "solar"}
RAW_GENERATION_TYPES = {"solar": "solar", "wind-turbine": "wind turbine"}
# Roles an air handler may name in its comma list.
AIR_HANDLER_ROLES = ("air_conditioner", "heater", "heatpump")

# Domain name -> values, as reported by the enum-domain report.
DOMAINS = {
    "household_type": HOUSEHOLD_TYPES,
    "utility": UTILITIES,
    "appliance_type": APPLIANCE_TYPES,
    "heater_energy_source": HEATER_SOURCES,
    "water_heater_energy_source": WATER_HEATER_SOURCES,
    "generation_type": GENERATION_TYPES,
}


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Map raw spellings to model values; anything else becomes null."""
    out = None
    for raw, value in mapping.items():
        out = F.when(c == raw, F.lit(value)) if out is None else out.when(c == raw, F.lit(value))
    return out


def ordinal(c: Column, values: tuple[str, ...]) -> Column:
    """Position (from 1) of a value in a domain; null outside it."""
    out = None
    for i, v in enumerate(values, start=1):
        out = F.when(c == v, F.lit(i)) if out is None else out.when(c == v, F.lit(i))
    return out


def utility_bit(c: Column) -> Column:
    """Bit of a utility in a mask: electric 1, gas 2, steam 4, liquid fuel 8."""
    return recode_int(c, {u: 1 << i for i, u in enumerate(UTILITIES)})


def recode_int(c: Column, mapping: dict[str, int]) -> Column:
    out = None
    for raw, value in mapping.items():
        out = F.when(c == raw, F.lit(value)) if out is None else out.when(c == raw, F.lit(value))
    return out


def utilities_text(mask: Column) -> Column:
    """Comma list (no spaces) of the utilities in a bit mask, in domain order; null when empty."""
    names = F.array(*[F.when((mask.bitwiseAND(1 << i)) != 0, F.lit(u)) for i, u in enumerate(UTILITIES)])
    text = F.array_join(F.filter(names, lambda x: x.isNotNull()), ",")
    return F.when(mask.isNull() | (mask == 0), F.lit(None).cast("string")).otherwise(text)


def mode_of(counts: list[tuple[str, Column]]) -> Column:
    """Value with the largest count; ties go to the earliest value of the list.

    Null when every count is zero or null.
    """
    n = len(counts)
    cands = F.array(*[F.struct(F.coalesce(c, F.lit(0)).cast("long").alias("n"), F.lit(n - i).alias("rank"),
                               F.lit(v).alias("value")) for i, (v, c) in enumerate(counts)])
    best = F.array_max(cands)
    return F.when(best["n"] > 0, best["value"])
