"""Readers bind by header name; writers produce the promised files."""

from __future__ import annotations

import os
import tempfile

from tarmac.sources import sinks
from tarmac.sources.feed import FEED_COLUMNS, read_feed_csv, read_lookup_csv
from tarmac.sources.sinks import read_report_csv, write_single_csv, write_table_csv


def test_feed_csv_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    path = os.path.join(folder, "delivery.csv")
    # A made-up delivery whose columns come in an unusual order, one missing.
    with open(path, "w") as fh:
        fh.write("Origin,ArrDelay,record_id,UniqueCarrier,Year,Month,DayofMonth\n")
        fh.write("SFO,  12,7,AA,2020,07,3\n")
        fh.write("NA,NA,8,BB,,1,4\n")
    df = read_feed_csv(spark, path)
    assert df.columns == FEED_COLUMNS
    rows = {r["record_id"]: r for r in df.collect()}
    assert rows[7]["Origin"] == "SFO" and rows[7]["ArrDelay"] == "  12" and rows[7]["Month"] == "07"
    assert rows[8]["Origin"] == "NA" and rows[8]["Year"] is None and rows[8]["Dest"] is None


def test_lookup_csv_keeps_values_exactly(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    path = os.path.join(folder, "carriers.csv")
    with open(path, "w") as fh:
        fh.write("Code,Description\nAA,Alpha Air  \naa,Alpha Air\nAA,Alpha Two\n")
    got = sorted(tuple(r) for r in read_lookup_csv(spark, path).collect())
    assert got == [("AA", "Alpha Air  "), ("AA", "Alpha Two"), ("aa", "Alpha Air")]


def test_single_csv_file_keeps_order_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-out-")
    report = spark.createDataFrame([("b", 3, None), ("a", 2, 1.5)], "k string, n bigint, v double").orderBy("n")
    out = write_single_csv(report.repartition(4).orderBy("n"), os.path.join(folder, "r"))
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines == ["k,n,v", "a,2,1.5", "b,3,"]
    assert read_report_csv(spark, out).count() == 2


def test_report_csv_reads_back_exactly(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-out-")
    # Made-up names with trailing blanks, a line break and quotes.
    names = ["Alpha Air  ", "Beta\nLines", 'The "Gamma" Co., Ltd', " Delta"]
    report = spark.createDataFrame([(n,) for n in names], "CarrierName string")
    for _ in range(2):  # the second run replaces the first
        write_single_csv(report, os.path.join(folder, "r"))
    assert sorted(r[0] for r in read_report_csv(spark, os.path.join(folder, "r")).collect()) == sorted(names)


def test_csv_tables_have_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10, raising=False)
    path = write_table_csv(spark.range(0, 35, 1, 1), str(tmp_path / "t"))
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 4
    assert sorted(int(r[0]) for r in spark.read.csv(path, header=True).collect()) == list(range(35))


def test_csv_tables_keep_every_value(spark, tmp_path):
    # Made-up names with the characters that CSV files tend to lose.
    rows = [("A", None), ("B", ""), ("C", " both ends "), ("D", 'a "quoted", \\name'), ("E", "two\nlines\r\nmore"), ("F", "NA"), ("", "\\"), (None, '"')]
    path = write_table_csv(spark.createDataFrame(rows, "Code string, Description string").select("Description", "Code"), str(tmp_path / "csv"))
    key = lambda r: tuple(map(repr, r))
    assert sorted(map(tuple, read_lookup_csv(spark, path).collect()), key=key) == sorted(rows, key=key)
