"""Line parsing, rejected lines, accounting and the feed-file reader."""

import os

import pytest

from roadwatch.operators.ingest import (
    ingest_file_accounting,
    ingest_reports,
    reject_reason_counts,
    rejected_reports,
)
from roadwatch.sources.feed_files import read_feed_lines

# Feed lines made up for the test, one per rule of the format.
CASES = [
    ("P1", "0,1,91,0,1,0,10,52800", (0, "1", 91, "0", 1, 0, 10, 52800)),
    ("P2", "30,007,95,A1,1,2,10,53000", (30, "007", 95, "A1", 1, 1, 10, 53000)),
    ("P3", "60,2,50,0,1,0,10,53100,,", (60, "2", 50, "0", 1, 0, 10, 53100)),
    ("P4", "90,,50,0,1,0,10,53200", (90, "", 50, "0", 1, 0, 10, 53200)),
    ("P5", "120,3,+150,0,9,-1,120,-5", (120, "3", 150, "0", 9, 1, 120, -5)),
    ("P6", "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", "number"),
    ("P7", "150,4,50,0,1,0,10", "fields"),
    ("P8", "180,4,50,0,1,0,10,53300,9", "fields"),
    ("P9", "210,4, 50,0,1,0,10,53400", "number"),
    ("P10", "240,4,50.0,0,1,0,10,53500", "number"),
    ("P11", "270,4,,0,1,0,10,53600", "number"),
    ("P12", "300,4,50,0,40000,0,10,53700", "range"),
    ("P13", '330,"4,5",50,0,1,0,10,53800', "fields"),
    ("P14", "", "fields"),
    ("time too large", "100000000001,4,50,0,1,0,10,1", "range"),
    ("time at bound", "-100000000000,4,50,0,1,0,10,1", (-100000000000, "4", 50, "0", 1, 0, 10, 1)),
    ("time overflows", "99999999999999999999,4,50,0,1,0,10,1", "range"),
    ("other digits", "١٢,4,50,0,1,0,10,1", "number"),
    ("tab separated", "1\t4\t50\t0\t1\t0\t10\t1", "fields"),
    ("carriage return", "1,4,50,0,1,0,10,1\r", "number"),
    ("byte-order mark", "﻿1,4,50,0,1,0,10,1", "number"),
    ("spaces in ids", "1, 4 ,50, 0 ,1,0,10,1", (1, " 4 ", 50, " 0 ", 1, 0, 10, 1)),
    ("leading zeros", "007,4,050,0,01,00,010,0001", (7, "4", 50, "0", 1, 0, 10, 1)),
    ("only commas", ",,,", "fields"),
]


@pytest.fixture()
def lines(spark):
    rows = [("c000/pos-0001.csv", i + 1, value) for i, (_, value, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "feed_file string, line_no int, value string")


def test_each_line_is_accepted_or_rejected_with_reason(lines):
    got = {r.line_no: tuple(r)[2:] for r in ingest_reports(lines).collect()}
    bad = {r.line_no: r.reason for r in rejected_reports(lines).collect()}
    for i, (name, _, expected) in enumerate(CASES, start=1):
        if isinstance(expected, str):
            assert bad.get(i) == expected, name
            assert i not in got, name
        else:
            assert got.get(i) == expected, name
            assert i not in bad, name


def test_rejected_line_is_verbatim(lines):
    out = {r.line_no: r.line for r in rejected_reports(lines).collect()}
    assert out[21] == "﻿1,4,50,0,1,0,10,1" and out[20].endswith("\r")


def test_counts_and_accounting_add_up(lines, spark):
    counts = {r.reason: r.lines for r in reject_reason_counts(lines).collect()}
    n_bad = sum(1 for _, _, e in CASES if isinstance(e, str))
    assert sum(counts.values()) == n_bad
    acct = ingest_file_accounting(lines.withColumn("received_at", lines.line_no.cast("timestamp"))).collect()
    assert len(acct) == 1
    a = acct[0]
    assert (a.lines, a.accepted, a.rejected) == (len(CASES), len(CASES) - n_bad, n_bad)
    assert (a.min_time_s, a.max_time_s) == (-100000000000, 120)


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.mark.parametrize("split_bytes", [None, 64])
def test_reader_numbers_lines_across_splits(spark, scratch_dir, split_bytes):
    # Made-up feed files: a byte-order mark, CRLF endings, empty lines, no final line feed.
    lines_a = ["﻿1,a,0,0,1,0,52,100", "2,a,0,0,1,0,52,100\r", "", "x" * 150] + [f"{i},b,1,0,1,0,1,1" for i in range(40)]
    write(os.path.join(scratch_dir, "c000", "pos-0000.csv"), ("\n".join(lines_a) + "\n").encode())
    write(os.path.join(scratch_dir, "c001", "pos-0000.csv"), "only,line".encode())
    write(os.path.join(scratch_dir, "c001", "pos-0001.csv"), b"")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r) for r in read_feed_lines(spark, scratch_dir).collect())
        raw = sorted(tuple(r) for r in read_feed_lines(spark, scratch_dir, strip_cr=False).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = [("c000/pos-0000.csv", i + 1, v.rstrip("\r")) for i, v in enumerate(lines_a)]
    expected.append(("c001/pos-0000.csv", 1, "only,line"))
    assert got == sorted(expected)
    assert ("c000/pos-0000.csv", 2, "2,a,0,0,1,0,52,100\r") in raw
