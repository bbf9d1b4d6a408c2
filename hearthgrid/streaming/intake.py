"""Streaming intake of household, appliance and generator submissions and of removal requests.

Each job reads a landing folder of form files as a stream, in arrival order, and applies every micro-batch to
the stored tables that the reports read, by the same functions as a batch run: `commit_submissions` and
`commit_removals` of `hearthgrid.plans.intake`. A micro-batch is one commit. Spark's checkpoint says where to go on after a
restart; a batch that was committed just before a stop comes again, and its forms, which are decided by then, change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.plans import intake
from hearthgrid.sources.raw import SCHEMAS

#: What a micro-batch of each kind of forms does to the store at a folder.
COMMITS: dict[str, Callable[[SparkSession, str, DataFrame], DataFrame]] = {
    "household": lambda spark, root, batch: intake.commit_submissions(spark, root, households=batch),
    "appliance": lambda spark, root, batch: intake.commit_submissions(spark, root, appliances=batch),
    "generator": lambda spark, root, batch: intake.commit_submissions(spark, root, generators=batch),
    "removal": intake.commit_removals,
}


def run(spark: SparkSession, kind: str, landing_dir: str, store_root: str, files_per_batch: int = 1) -> None:
    """Applies all waiting forms of a kind (household, appliance, generator or removal) to the stored tables, then stops.

    Appliance and generator forms may name households that the household stream registered in the same store before.
    """
    forms = (spark.readStream.schema(SCHEMAS[f"{kind}_forms"]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir))
    query = (forms.writeStream.foreachBatch(lambda batch, _: COMMITS[kind](spark, store_root, batch) and None)
             .option("checkpointLocation", f"{store_root.rstrip('/')}/_streams/{kind}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
