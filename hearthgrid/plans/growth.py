"""How the registry grows day by day through submitted forms and removals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.plans.intake import ACCEPTED, distinct_forms

#: What each kind of form adds.
ADDED = {"household": "households", "appliance": "appliances", "generator": "generators"}


def _day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def registry_growth(forms: dict[str, DataFrame], decisions: DataFrame, loaded: dict[str, int]) -> DataFrame:
    """One row per day from the first to the last form of any kind: items added and removed, and totals at its end.

    `forms` holds the household, appliance, generator and removal forms, `decisions` the registry's decision on each
    (form, seq, status), `loaded` the numbers of households, appliances and generators before any form. An item asked
    away several times is removed on the day of the smallest seq. Forms are summed up by day before the totals
    are run, so the window that orders the days holds one row for each.
    """
    def accepted(kind: str) -> DataFrame:
        said_yes = decisions.where((F.col("form") == kind) & (F.col("status") == ACCEPTED)).select("seq")
        return distinct_forms(forms[kind]).join(said_yes, "seq", "left_semi").withColumn("day", _day("submitted_at"))

    events = [accepted(kind).select("day", F.lit(f"{what}_added").alias("event")) for kind, what in ADDED.items()]
    events.append(accepted("removal").groupBy("target", "email", "number").agg(F.min_by("day", "seq").alias("day"))
                  .select("day", F.concat("target", F.lit("s_removed")).alias("event")))
    counted = ("households_added", "appliances_added", "appliances_removed", "generators_added", "generators_removed")
    daily = reduce(DataFrame.unionByName, events).groupBy("day").agg(*[F.count_if(F.col("event") == c).alias(c) for c in counted])

    times = reduce(DataFrame.unionByName, [f.select("submitted_at") for f in forms.values()])
    span = times.agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence(_day("first"), _day("last"))).alias("day"))

    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = {what: F.col(f"{what}_added") - (F.col(f"{what}_removed") if what != "households" else F.lit(0)) for what in ADDED.values()}
    return (days.join(daily, "day", "left").na.fill(0, list(counted))
            .select("day", *counted, *[(F.lit(loaded[what]) + F.sum(n).over(so_far)).cast("long").alias(what) for what, n in change.items()]))
