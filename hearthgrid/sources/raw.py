"""Raw inputs with declared schemas.

Five bulk files (postal codes, manufacturers, households, appliances,
generators) and four form-submission tables. Each is read with the schema
below, never inferred, as Parquet `<raw_dir>/<name>.parquet`; the bulk files
may also be read from delimited text (CSV or TSV with a header row).
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, F4, L, B, TS = T.StringType(), T.IntegerType(), T.FloatType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "postal_codes": _schema(("Zip", S), ("City", S), ("State", S), ("Latitude", F4), ("Longitude", F4)),
    "manufacturers": _schema(("manufacturer_name", S)),
    "household_records": _schema(
        ("email", S), ("postal_code", S), ("household_type", S), ("square_footage", I),
        ("heating", I), ("cooling", I), ("utilities", S)),
    "appliance_records": _schema(
        ("household_email", S), ("appliance_number", I), ("manufacturer_name", S), ("model", S), ("btu", I),
        ("appliance_type", S), ("rpm", I), ("air_handler_types", S), ("eer", F4), ("seer", F4), ("hspf", F4),
        ("energy_source", S), ("tank_size", F4), ("temperature", I)),
    "generator_records": _schema(
        ("household_email", S), ("power_number", I), ("energy_source", S), ("kilowatt_hours", I), ("battery", I)),
    "household_forms": _schema(
        ("seq", L), ("submitted_at", TS), ("email", S), ("postal", S), ("home_type", S), ("square_footage", S),
        ("thermostat_heating", S), ("no_heat", B), ("thermostat_cooling", S), ("no_cooling", B),
        ("has_electric", B), ("has_gas", B), ("has_steam", B), ("has_liquid_fuel", B)),
    "appliance_forms": _schema(
        ("seq", L), ("submitted_at", TS), ("email", S), ("appliance_type", S), ("manufacturer", S),
        ("model_name", S), ("btu", S), ("fan_rpm", S), ("air_conditioner", B), ("eer", S), ("heater", B),
        ("energy_source_air", S), ("heat_pump", B), ("seer", S), ("hspf", S), ("energy_source_water", S),
        ("tank_size", S), ("temperature", S)),
    "generator_forms": _schema(
        ("seq", L), ("submitted_at", TS), ("email", S), ("generator_type", S), ("monthly_kwh", S),
        ("storage_kwh", S)),
    "removal_forms": _schema(
        ("seq", L), ("submitted_at", TS), ("email", S), ("target", S), ("number", I)),
}

BULK_TABLES = ("postal_codes", "manufacturers", "household_records", "appliance_records", "generator_records")
FORM_TABLES = ("household_forms", "appliance_forms", "generator_forms", "removal_forms")


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table from `<raw_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(raw_dir, name))


def read_bulk(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The five bulk tables of a load, by name."""
    return {name: read_table(spark, raw_dir, name) for name in BULK_TABLES}


#: Column with the original text of values that could not be read, as JSON; null if a row has none.
UNREADABLE = "unreadable"


def _delimited_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The columns of delimited files as text.

    A field with a line break leaves an odd number of quotes on its first line. Files with such lines are read by one
    task each, and so are those with lines of white space only, which Spark drops when it splits a file.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    whole = (quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")
    files = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), whole.alias("whole"))
             .groupBy("file").agg(F.bool_or("whole").alias("whole")).orderBy("file").collect())
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    kinds = {kind: [unquote(f["file"]) for f in files if f["whole"] == kind] for kind in (False, True)}
    parts = [reader.option("multiLine", kind).csv(paths) for kind, paths in kinds.items() if paths]
    return reduce(DataFrame.unionByName, parts) if parts else reader.csv(path)


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = "\t") -> DataFrame:
    """A bulk table from delimited text with a header row (TSV by default, CSV with sep=',').

    Columns are matched by their header names, in any order. White space, quotes and line breaks inside
    quoted fields are kept: trailing spaces of postal codes and e-mail addresses are part
    of the raw values the load must judge. A quote inside a field is doubled, and a quoted empty field
    is empty text, not null. An integer may have a zero fraction
    (`300.0`). Text that is no value of its column's type gives null and is kept in the
    column `unreadable`, which makes the load reject the row. Many tasks share a large file, unless
    a field in it holds a line break.
    """
    text = _delimited_text(spark, path, sep)

    def value(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType):
            return F.col(field.name)
        whole = F.regexp_replace(field.name, r"^(\s*[+-]?\d+)\.0+(\s*)$", "$1$2") if isinstance(field.dataType, T.IntegerType) else F.col(field.name)
        return whole.try_cast(field.dataType)

    fields = SCHEMAS[name].fields
    lost = [(f.name, F.col(f.name).isNotNull() & value(f).isNull()) for f in fields if not isinstance(f.dataType, T.StringType)]
    problem = F.lit(None).cast("string")
    if lost:
        kept = F.to_json(F.struct(*[F.when(bad, F.col(c)).alias(c) for c, bad in lost]))
        problem = F.when(F.greatest(F.lit(False), *[bad for _, bad in lost]), kept)
    return text.select(*[value(f).alias(f.name) for f in fields], problem.alias(UNREADABLE))


def with_unreadable(table: DataFrame) -> DataFrame:
    """The table with the column `unreadable`, null where the source is typed."""
    return table if UNREADABLE in table.columns else table.withColumn(UNREADABLE, F.lit(None).cast("string"))


def read_bulk_delimited(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The five bulk tables of a delivery in text form: `postal_codes.csv`, and `<name>.tsv` for the others."""
    root = raw_dir.rstrip("/")
    return {name: read_delimited(spark, f"{root}/{name}.csv", name, ",") if name == "postal_codes"
            else read_delimited(spark, f"{root}/{name}.tsv", name) for name in BULK_TABLES}
