"""CSV with quoted line breaks equals Python's reader, wherever files are cut.

All records are made up for the tests, some deliberately broken."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from lodgerank.sources.quoted_csv import read_csv_records, read_quoted_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n", T.DoubleType())])


@pytest.mark.parametrize("block", [40, 257, 1 << 20])
def test_records_survive_any_cut(spark, tmp_path, block):
    rng = random.Random(block)
    texts = ["", " outer ", 'say "hi"', "back\\slash", "a,b", "two\nlines", "cr\r\nlf", '"', "é·\n\n\n", "long\n" * 60, "plain"]
    rows = [(i, rng.choice(texts), i / 4) for i in range(400)]
    for k in range(2):
        with open(tmp_path / f"part{k}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_NONNUMERIC, lineterminator=["\n", "\r\n"][k])
            out.writerows([("id", "text", "n"), *rows[k::2]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        good, bad = read_quoted_csv(spark, str(tmp_path), SCHEMA)
        if block < 1000:
            assert read_csv_records(spark, str(tmp_path)).rdd.getNumPartitions() > 8
        assert sorted(tuple(r) for r in good.collect()) == rows
        assert bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_broken_records_are_set_aside(spark, tmp_path):
    lines = ['id,text,n', '1,"ok, fine",2.5', '2,"",', '3,,1', '4,"short"', '5,"x",n/a', '6,"x",1,"more"', "", "seven,\"x\",1"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    good, bad = read_quoted_csv(spark, str(tmp_path / "a.csv"), SCHEMA)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "ok, fine", 2.5), (2, "", None), (3, None, 1.0)]
    assert {r.record for r in bad.collect()} == {lines[4], lines[5], lines[6], lines[8]}
