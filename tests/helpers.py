"""Small helpers to build test tables and compare DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.sources.raw import SCHEMAS


def raw_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)
    return a == b


def bytes_moved(df: DataFrame) -> int:
    """Runs a plan that broadcasts nothing on its own, and adds up what its shuffles write."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in conf.items():
        df.sparkSession.conf.set(key, value)
    try:
        run = df.select("*")._jdf.queryExecution()
        run.toRdd().count()
        nodes, total = [run.executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("dataSize").value()
            nodes += [node.children().apply(k) for k in range(node.children().size())]
        return total
    finally:
        for key in conf:
            df.sparkSession.conf.unset(key)
