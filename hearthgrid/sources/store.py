"""A store of model tables in a shared folder, written all-or-nothing.

Every write goes to a fresh folder `<root>/tables/<name>/<attempt>` and is
recorded in the commit log `<root>/_commits/` (one small record folder per
write, so concurrent writes never share an output folder) only after Spark
has committed it, together with its row count. Readers see only recorded folders, so a
table is either wholly there or absent. Appended rows get folders of their own,
and one record adds them to all their tables at once. A job stopped midway and started
again rewrites only the tables that have no record, and never duplicates
rows. Folders of attempts that were never recorded are left in place for the
operator to inspect; nothing is deleted.

Removed appliances and generators are marked, not rewritten: the table `removed_items` names them, and
readers leave out the rows it names. A mark holds for rows that were written before it, so a
number that is given again later is not hidden.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.operators.keys import split_by_keys, with_likely_keys
from hearthgrid.sources.literal import literal_rows

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("appended", T.BooleanType()),
    T.StructField("committed_at", T.TimestampType()),
])


REMOVED = "removed_items"
REMOVED_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("email", T.StringType()),
                               T.StructField("number", T.IntegerType())])
#: Tables that lose rows by removals: the removed item's kind and the table's name for its number.
REMOVAL_KEYS = {**dict.fromkeys(("appliance", "air_handler", "air_conditioner", "heater", "heat_pump", "water_heater"),
                                ("appliance", "appliance_number")),
                "power_generation": ("generator", "power_generator_number")}
#: Spark broadcasts this many removed items; with more of them, only rows that they seem to name are moved to be compared.
MAX_BROADCAST_ITEMS = 100_000
_WRITTEN = "_written"  # when a row was written, in nanoseconds


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (spark.checkpoint.dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return base.rstrip("/")


class TableStore:
    """Model tables under one root folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, list[tuple[str | None, int]]] | None = None
        self._lock = threading.Lock()

    def _parts(self) -> dict[str, list[tuple[str | None, int]]]:
        """The folders of each committed table with their row counts; removals have no folder and count below zero."""
        with self._lock:
            if self._known is None:
                self._known = self._read_commits()
            return dict(self._known)

    def commits(self) -> dict[str, int]:
        """Committed tables: name -> rows."""
        return {name: sum(rows for _, rows in parts) for name, parts in self._parts().items()}

    def _read_commits(self) -> dict[str, list[tuple[str | None, int]]]:
        """The latest whole write of each table and all that was appended since."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}  # nothing was ever written here
        known: dict[str, list[tuple[str | None, int]]] = {}
        for r in log.orderBy("committed_at", "appended").collect():
            before = known.get(r["table_name"], []) if r["appended"] else []
            known[r["table_name"]] = [*before, (r["path"], r["rows"])]
        return known

    def has(self, name: str) -> bool:
        return name in self.commits()

    def _put(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write rows to a fresh folder; they are counted on the way, which costs no extra job."""
        attempt = uuid.uuid4().hex
        path = f"{self.root}/tables/{name}/{attempt}"
        seen = Observation(f"rows-{attempt}")
        df = df.withColumn(_WRITTEN, F.lit(time.time_ns()))
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path, int(seen.get["rows"])

    def _record(self, label: str, entries: list[tuple[str, str | None, int, bool]]) -> None:
        """One commit record for some (table, path, rows, appended); readers see all of them or none."""
        record = literal_rows(self.spark, _COMMIT_SCHEMA, [(*entry, None) for entry in entries])
        (record.withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/_commits/{label}-{uuid.uuid4().hex}"))
        with self._lock:
            if self._known is not None:
                for name, path, rows, appended in entries:
                    self._known[name] = [*(self._known.get(name, []) if appended else []), (path, rows)]

    def write(self, name: str, df: DataFrame) -> int:
        """Write a table as a whole, then record it; returns its row count."""
        path, rows = self._put(name, df)
        self._record(name, [(name, path, rows, False)])
        return rows

    def append(self, tables: dict[str, DataFrame], removed: DataFrame | None = None) -> None:
        """Add rows to several tables and remove items from others, in one step; what a table holds already isn't written again.

        `removed` (target, email, number) names appliances, which go with their subtype rows, and generators.
        """
        known = self._parts()
        new = {**tables, **({} if removed is None else {REMOVED: removed.to(REMOVED_SCHEMA)})}
        written = [(name, *self._put(name, df), True) for name, df in new.items()]
        lost = {} if removed is None else {r["name"]: r["count"] for r in self.named_rows(removed).groupBy("name").count().collect()}
        self._record("append", [e for e in written if e[2] or e[0] not in known] + [(name, None, -n, True) for name, n in lost.items()])

    def named_rows(self, removed: DataFrame) -> DataFrame:
        """The rows that the removed items (target, email, number) have in all tables: each one's table name. Only rows that they seem to name move."""
        found = literal_rows(self.spark, T.StructType([T.StructField("name", T.StringType())]), [])
        for name, (target, number) in REMOVAL_KEYS.items():
            if self.has(name):
                keys = removed.where(F.col("target") == target).select("email", F.col("number").alias(number))
                rows = with_likely_keys(self.read(name), keys, ["email", number])
                found = found.unionByName(rows.join(keys.distinct(), ["email", number]).select(F.lit(name).alias("name")))
        return found

    def changes(self, name: str) -> tuple[int, int]:
        """Rows added to and removed from a table since it was written as a whole."""
        later = [rows for _, rows in self._parts()[name][1:]]
        return sum(n for n in later if n > 0), -sum(n for n in later if n < 0)

    def branch(self, root: str) -> TableStore:
        """A new store that starts with this one's tables, read where they are; later writes to either leave the other as it is."""
        new = TableStore(self.spark, root)
        new._record("branch", [(name, path, rows, k > 0) for name, parts in self._parts().items()
                               for k, (path, rows) in enumerate(parts)])
        return new

    def adopt(self, other: TableStore, also: dict[str, DataFrame]) -> None:
        """Replace all tables by another store's, read where they are, and by some new ones, in one step; tables that neither has are emptied."""
        parts = other._parts()
        stale = {name: self.read(name).limit(0) for name in self._parts() if name not in parts and name not in also}
        self._record("adopt", [(name, path, rows, k > 0) for name, some in parts.items() for k, (path, rows) in enumerate(some)]
                     + [(name, *self._put(name, df), False) for name, df in {**also, **stale}.items()])

    def read(self, name: str) -> DataFrame:
        parts = self._parts()
        if name not in parts:
            raise KeyError(f"table {name} is not in the store at {self.root}")
        table = self._rows(parts[name])
        if name in REMOVAL_KEYS and REMOVED in parts:
            target, number = REMOVAL_KEYS[name]
            marks = self._rows(parts[REMOVED]).where(F.col("target") == target).select(
                F.col("email").alias("_email"), F.col("number").alias("_number"), F.col(_WRITTEN).alias("_removed"))
            gone = (F.col("email") == F.col("_email")) & (F.col(number) == F.col("_number")) & (F.col(_WRITTEN) < F.col("_removed"))
            if sum(rows for _, rows in parts[REMOVED]) > MAX_BROADCAST_ITEMS:
                named, others = split_by_keys(table, marks.select(F.col("_email").alias("email"), F.col("_number").alias(number)), ["email", number])
                table = others.unionByName(named.join(marks, gone, "left").where(F.col("_removed").isNull()).select(table.columns))
            else:
                table = table.join(marks, gone, "left_anti")
        return table.drop(_WRITTEN)

    def _rows(self, parts: list[tuple[str | None, int]]) -> DataFrame:
        return self.spark.read.parquet(*[path for path, _ in parts if path])

    def read_all(self, names) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in names}
