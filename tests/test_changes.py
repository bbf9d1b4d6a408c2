"""Loads that notice changed files, delimited files by column name, and reports with hand-written rows."""

import json
import os
import shutil

from pyspark.sql import functions as F

from hearthgrid import jobs
from hearthgrid.plans import load as ld
from hearthgrid.sources import raw as raw_src
from tests.helpers import raw_table, rows_of


def test_a_file_replaced_in_place_is_loaded_again(spark, data_dir, scratch):
    folder = f"{scratch}/delivery"
    shutil.copytree(data_dir / "sf0.001", folder, copy_function=shutil.copyfile)
    assert jobs.load_manufacturers(spark, folder).count() > 1
    path = f"{folder}/manufacturers.parquet"
    raw_table(spark, "manufacturers", [("Only One",)]).toPandas().to_parquet(path)
    assert rows_of(jobs.load_manufacturers(spark, folder)) == [("Only One",)]


def test_delimited_columns_are_matched_by_name(spark, scratch):
    header = ["cooling", "email", "postal_code", "household_type", "square_footage", "heating", "utilities"]
    lines = ["\t".join(header), "70\ta@x.org\t00501 \thouse\t300.0\t-5\tgas", "\tb@x.org\t501\thouse\t\t\t"]
    with open(f"{scratch}/h.tsv", "w") as f:
        f.write("\n".join(lines))
    got = rows_of(raw_src.read_delimited(spark, f"{scratch}/h.tsv", "household_records"))
    assert got == [("a@x.org", "00501 ", "house", 300, -5, 70, "gas", None), ("b@x.org", "501", "house", None, None, None, None, None)]


def test_large_text_files_are_shared_by_many_tasks(spark, scratch):
    # Made-up makers: one file has a line break within a name, one a name of blanks.
    names = {"plain file.tsv": [f'Maker "{k}"' for k in range(200)], "breaks.tsv": ["Two\nlines", *(f"Firm {k}" for k in range(200))], "blank.tsv": ["  ", "X"]}
    os.mkdir(f"{scratch}/makers")
    for file, rows in names.items():
        with open(f"{scratch}/makers/{file}", "w") as f:
            f.writelines([f"{row}\n" for row in ["manufacturer_name", *('"' + r.replace('"', '""') + '"' if r.strip() else r for r in rows)]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        got = raw_src.read_delimited(spark, f"{scratch}/makers", "manufacturers").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["manufacturer_name"] for r in got) == sorted(sum(names.values(), []))
    assert len({r["task"] for r in got if r["manufacturer_name"].startswith("Maker")}) > 3
    assert len({r["task"] for r in got if r["manufacturer_name"].startswith("Firm")}) == 1


def test_a_text_delivery_loads_and_keeps_unreadable_values(spark, scratch):
    # Made-up delivery: values with quotes, tabs and line breaks, and numbers that can't be read.
    files = {
        "postal_codes.csv": 'State,Zip,City,Latitude,Longitude\nNY,00501,"New\n""Town"", East",40.5,-73\nNY,502,B,north,-73\n',
        "manufacturers.tsv": "manufacturer_name\nAcme  Heat\n",
        "household_records.tsv": "email\tpostal_code\thousehold_type\tsquare_footage\theating\tcooling\tutilities\n"
                                 "a@x.test\t501\thouse\t1200.0\t\t70.0\tgas\nb@x.test\t501\thouse\t1,200\t\t\t\nc@x.test\t501\thouse\t900\twarm\t\t\n",
        "appliance_records.tsv": "\t".join(raw_src.SCHEMAS["appliance_records"].names) + "\n"
                                 'a@x.test\t1\tAcme  Heat\t"M\t1"\t900\twater_heater\t\t\t\t\t\tgas\t40.5\t\n'
                                 "a@x.test\tsecond\tAcme  Heat\tM\t900\twater_heater\t\t\t\t\t\tgas\t40.5\t\n",
        "generator_records.tsv": "household_email\tpower_number\tenergy_source\tkilowatt_hours\tbattery\na@x.test\t1\tsolar\t300.5\t\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    found = ld.load_model(raw_src.read_bulk_delimited(spark, scratch))
    assert rows_of(found["postal"].select("postal_code", "city")) == [("501", 'New\n"Town", East')]
    assert rows_of(found["households"]) == [("a@x.test", "501", "house", 1200, None, 70)]
    assert rows_of(found["appliance"].select("email", "model_name")) == [("a@x.test", "M\t1")]
    assert found["power_generation"].isEmpty()
    lost = {(r["source_table"], r["reason"], json.loads(r["record"])["unreadable"]) for r in found.quarantine.collect()}
    assert lost == {("postal_codes", "unreadable value", '{"Latitude":"north"}'),
                    ("household_records", "unreadable value", '{"square_footage":"1,200"}'),
                    ("household_records", "unreadable value", '{"heating":"warm"}'),
                    ("appliance_records", "missing key", '{"appliance_number":"second"}'),
                    ("generator_records", "unreadable value", '{"kilowatt_hours":"300.5"}')}
