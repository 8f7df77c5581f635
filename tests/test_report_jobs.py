"""Archive, approaches, traffic, notices and speed profiles: hand-built cases, and whole tables against SQL."""

import os

import pytest

from roadwatch.plans import approaches, archive, notices, traffic
from roadwatch.plans.corrections import alert_corrections
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = [
    (archive.report_archive_from_table, archive.REPORT_ARCHIVE_SQL),
    (approaches.accident_approaches_from_table, approaches.ACCIDENT_APPROACHES_SQL),
    (traffic.segment_traffic_from_table, traffic.SEGMENT_TRAFFIC_SQL),
    (notices.fine_notices_from_table, notices.FINE_NOTICES_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_whole_table_matches_sql(spark, data_root, size, query, sql):
    folder = os.path.join(data_root, size)
    assert_same_rows(query(spark, folder), duckdb_rows(folder, sql))


def test_archive_is_the_same_however_it_is_loaded(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "MERGED_PARTS", 2)
    # Made-up feed lines: one report sent three times, one that differs in its lane, one malformed line in each file.
    values = ["5,1,50,0,1,0,10,1", "5,1,+50,0,1,0,10,1,", "5,1,50,0,2,0,10,1", "5,1,050,0,1,0,10,1"]
    rows = [(f"c000/pos-{k}.csv", i, f"2026-03-02 06:0{k}:00", v) for k in range(7) for i, v in enumerate([values[k % 4], "bad"])]
    lines = spark.createDataFrame(rows, "feed_file string, line_no int, received_at string, value string").withColumn(
        "received_at", archive.F.to_timestamp("received_at"))

    def loaded(name, steps):
        for files in steps:
            kept = archive.ReportArchive(spark, os.path.join(scratch_dir, name))  # a new run each time
            kept.load(lines.filter(archive.F.substring("feed_file", 10, 1).cast("int").isin(files)))
        assert kept.rejected().count() == 7 and kept.files().count() == 7
        return sorted(map(tuple, kept.reports().collect()))

    once = loaded("once", [list(range(7))])
    assert once == loaded("often", [[3], [3, 1], [0, 2], [6], [6], [4, 5, 6], [0]])
    assert [r[8] for r in once] == [5, 2]


def test_parts_cover_all_loads():
    for loads in range(600):
        starts = [k for start, size in archive.parts_of(loads) for k in range(start, start + size)]
        assert starts == list(range(loads)) and len(archive.parts_of(loads)) < 3 * archive.MERGED_PARTS


def test_only_vehicles_behind_a_stop_approach_it(reports):
    stop = [(t, "s", 0, "0", 1, 0, 1, 6000) for t in (0, 30, 60, 5000)]
    cars = [(10, "a", 50, "0", 1, 0, 0, 720), (20, "a", None, "0", 1, 0, 1, 5900), (10, "far", 50, "0", 1, 0, 0, 719), (10, "ahead", 50, "0", 1, 0, 1, 6001),
            (5001, "late", 50, "0", 1, 0, 1, 6000), (4000, "b", 50, "0", 1, 0, 1, 6000), (10, "west", 50, "0", 1, 1, 1, 5900), (10, "c", 50, "1", 1, 0, 1, 5900)]
    got = sorted(tuple(r)[3:] for r in approaches.accident_approaches(reports(stop + cars + cars[:2])).collect())
    assert got == [(6000, 0, "a", 10, 20, 100), (6000, 0, "b", 4000, 4000, 0)]


def test_traffic_windows_and_unknown_speeds(reports):
    rows = [(-1, "a", None, "0", 1, 0, 3, 9), (0, "a", 0, "0", 1, 0, 3, 9), (0, "a", 0, "0", 1, 0, 3, 9), (299, "b", 30, "0", None, 0, 3, 9), (300, "b", 30, "0", 1, 0, 3, 9)]
    got = sorted(tuple(r)[3:] for r in traffic.segment_traffic(reports(rows)).collect())
    assert got == [(-300, 1, 1, 0, None), (0, 2, 2, 1, 15.0), (300, 1, 1, 0, 30.0)]


def test_shared_id_is_found_without_a_second_fine(reports):
    rows = [(5, "0", 95, "0", 1, 0, 3, 9), (5, "0", 95, "0", 1, 0, 3, 9), (9, "0", 10, "0", 1, 0, 3, 9), (9, "0", 10, "1", 1, 0, 3, 9), (5, "7", 99, "0", 1, 0, 3, 9)]
    got = sorted((r.vid, r.speed_fines, r.avg_speed_fines, r.top_spd, r.shared_id) for r in notices.fine_notices(reports(rows)).collect())
    assert got == [("0", 1, 0, 95, True), ("7", 1, 0, 99, False)]


def test_corrections_turn_live_alerts_into_full_ones(spark):
    live = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, 0.5), ("c", 3, None)], "output string, t1 long, avg_mph double")
    full = spark.createDataFrame([("a", 1, None), ("b", 2, 0.5), ("b", 2, 0.25)], live.schema)
    got = sorted((r.output, r.avg_mph, r.live_copies, r.full_copies) for r in alert_corrections(live, full).collect())
    assert got == [("a", None, 2, 1), ("b", 0.25, 0, 1), ("c", None, 1, 0)]
