"""Ramps, tolls, radar sites and trips of shared ids: hand-built cases, and whole tables against SQL or plain Python."""

import os

import pandas as pd
import pytest

from roadwatch.plans import radar_placement, ramps, tolls
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = [
    (ramps.origin_destination_from_table, ramps.ORIGIN_DESTINATION_SQL),
    (tolls.congestion_tolls_from_table, tolls.CONGESTION_TOLLS_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_whole_table_matches_sql(spark, data_root, size, query, sql):
    folder = os.path.join(data_root, size)
    got = query(spark, folder)
    assert got.count() > 0
    assert_same_rows(got, duckdb_rows(folder, sql))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_radar_sites_match_a_plain_search(spark, data_root, size):
    folder = os.path.join(data_root, size)
    fast = duckdb_rows(folder, "SELECT DISTINCT vid, xway, dir, seg FROM position_reports WHERE spd > 90")
    sites = {}
    for r in fast.itertuples():
        sites.setdefault((r.xway, r.dir, r.seg), set()).add(r.vid)
    caught, rows, speeders = set(), [], fast["vid"].nunique()
    while len(rows) < 10 and len(caught) < speeders:
        best = min(sites, key=lambda s: (-len(sites[s] - caught), s))
        new = len(sites[best] - caught)
        caught |= sites[best]
        rows.append((len(rows) + 1, *best, len(sites[best]), new, len(caught) / speeders))
    columns = ["rank", "xway", "dir", "seg", "vehicles", "new_vehicles", "share_caught"]
    assert_same_rows(radar_placement.radar_sites_from_table(spark, folder), pd.DataFrame(rows, columns=columns))


def test_no_speeders_need_no_radar(reports):
    assert radar_placement.radar_sites(reports([(0, "a", 90, "0", 1, 0, 3, 9)])).collect() == []


def test_journeys_join_an_exit_to_the_entry_before_it(reports):
    drive = [(0, "a", 50, "0", 0, 0, 1, 100), (30, "a", 50, "0", 1, 0, 1, 800), (60, "a", 50, "0", None, 0, 2, 1500), (90, "a", 50, "0", 4, 0, 3, 2200), (120, "a", 50, "0", 4, 0, 3, 2300)]
    mixed = [(0, "0", 50, "0", 0, 0, 1, 100), (90, "0", 50, "0", 4, 0, 3, 2200), (90, "0", 50, "0", 1, 0, 3, 2201)]
    got = [tuple(r) for r in ramps.origin_destination(reports(drive + drive[:2] + mixed)).collect()]
    assert got == [("0", 0, 1, 3, 1, 90, 90.0, 90)]


def test_toll_is_waived_before_an_accident(reports):
    crawl = [(t, v, 10, "0", 1, 0, 5, 9000 + t) for t in (0, 100) for v in "abc"]
    enter = [(300, "x", 60, "0", 1, 0, 4, 8000), (400, "x", 60, "0", 1, 0, 5, 8900), (7200, "x", 60, "0", 1, 0, 5, 8950)]
    crash = [(t, "s", 0, "0", 1, 0, 9, 16000) for t in (0, 30, 60, 90)]

    def paid(rows):
        return [(r.time_s, r.vehicles, r.toll) for r in tolls.congestion_tolls(reports(rows)).filter("vid = 'x'").orderBy("time_s").collect()]

    assert paid(crawl + enter) == [(300, 0, 0), (400, 3, 3)]
    assert paid(crawl + enter + crash) == [(300, 0, 0), (400, 3, 0)]
    assert paid(crawl + enter + [(*r[:6], 10, 17000) for r in crash]) == [(300, 0, 0), (400, 3, 3)]


def test_accidents_block_each_window_once(spark):
    alerts = [(0, 650, "0", 0, 5), (10, 20, "0", 0, 5), (400, 1000, "0", 0, 5), (2000, 2000, "0", 0, 5)]
    got = tolls.accidents_ahead(spark.createDataFrame(alerts, "start_time long, end_time long, xway string, dir int, seg int"), segments=1)
    assert sorted((r.seg, r.window_start) for r in got.collect()) == [(s, w) for s in (4, 5) for w in (0, 300, 600, 900, 1800)]
