"""Average-speed control on hand-built trajectories and its laws."""

import math

import pytest

from roadwatch.plans.average_speed import average_speed_fines, corridor_crossings, corridor_sessions, section_control_fines


def east(step, n, vid="1", xway="0", shift_from=None, t0=0, d=0):
    rows = []
    for i in range(n):
        t = t0 + 30 * i + (1 if shift_from is not None and i >= shift_from else 0)
        pos = 274000 + step * i
        rows.append((t, vid, 70, xway, 1, d, pos // 5280, pos))
    return rows


def west(step, n):
    return [(30 * i, "1", 70, "0", 1, 1, (301500 - step * i) // 5280, 301500 - step * i) for i in range(n)]


def fines(reports, rows, **kw):
    return sorted((r.entry_time, r.exit_time, round(r.avg_mph, 4)) for r in average_speed_fines(reports(rows), **kw).collect())


@pytest.mark.parametrize("bucket_s", [3600, 45, 7])
def test_a1_gaps_of_thirty_seconds_merge(reports, bucket_s):
    assert fines(reports, east(1000, 28), bucket_s=bucket_s) == [(30, 780, 74.5647)]


def test_a2_absolute_distance(reports):
    assert fines(reports, west(1000, 28)) == [(30, 780, 74.5647)]


def test_a3_a4_limit_is_strict(reports):
    assert fines(reports, east(804, 35)) == []
    assert fines(reports, east(805, 35)) == [(30, 990, 60.0246)]


def test_a5_never_reaching_the_exit_guard(reports):
    assert fines(reports, east(1000, 27)) == []


def test_a6_thirty_one_second_gap_splits(reports):
    assert fines(reports, east(1000, 28, shift_from=14)) == []


def test_a7_one_fine_per_crossing(reports):
    rows = east(1000, 28) + east(1000, 28, t0=3600)
    assert fines(reports, rows, bucket_s=600) == [(30, 780, 74.5647), (3630, 4380, 74.5647)]


def test_a8_guards_without_end_segments(reports):
    rows = [(0, "1", 70, "0", 1, 0, 51, 274000), (30, "1", 70, "0", 1, 0, 57, 301000)]
    assert fines(reports, rows) == []


def test_a9_zero_elapsed_time_is_not_fined(reports):
    rows = [(t, "1", 70, "0", 1, 0, p // 5280, p) for t, p in [(0, 274000), (30, 275000), (60, 301000)]]
    assert fines(reports, rows) == []
    crossing = corridor_crossings(reports(rows)).collect()
    assert len(crossing) == 1 and crossing[0].avg_mph is None


def test_a10_direction_not_checked_against_movement(reports):
    assert fines(reports, east(1000, 28, d=1)) == [(30, 780, 74.5647)]


def test_a11_entry_and_exit_in_one_segment(reports):
    pts = [(0, 274000), (30, 275000), (60, 276000), (90, 301000)]
    rows = [(t, "1", 70, "0", 1, 0, p // 5280, p) for t, p in pts]
    assert fines(reports, rows) == [(30, 60, 74.5647)]


def test_partial_crossings_are_not_fined(reports):
    full = east(1000, 28)
    first = [r for r in full if r[6] <= 54]
    second = [r for r in full if r[6] >= 55]
    assert fines(reports, first) == [] and fines(reports, second) == []


def test_key_includes_highway_and_direction(reports):
    rows = east(1000, 28, vid="7") + east(1000, 28, vid="7", xway="1") + east(1000, 28, vid="007")
    assert len(fines(reports, rows)) == 3


def test_tied_entry_takes_lowest_position_and_speed_formula(reports):
    rows = east(1000, 28)
    rows.append((30, "1", None, "0", 1, 0, 52, 274500))
    out = corridor_crossings(reports(rows)).collect()
    assert len(out) == 1 and (out[0].entry_time, out[0].entry_pos) == (30, 274500)
    r = out[0]
    mps = abs(r.exit_pos - r.entry_pos) / (r.exit_time - r.entry_time)
    assert math.isclose(r.avg_mps, mps) and math.isclose(r.avg_kmh, mps * 3.6) and math.isclose(r.avg_mph, mps * 2.23694)


def test_sessions_count_every_corridor_report(reports):
    rows = east(1000, 28) + east(1000, 28)[:5] + [(5000, "9", None, "0", None, 0, 53, 1)]
    s = corridor_sessions(reports(rows)).collect()
    assert sum(r.n_reports for r in s) == sum(1 for r in rows if 51 <= r[6] <= 57)
    assert {(r.saw_seg51, r.saw_seg57, r.complete) for r in s} == {(True, True, True), (False, False, False)}


def test_sections_own_bounds_limits_and_reversed(spark, reports):
    sections = spark.createDataFrame(
        [(1, None, 52, 56, 60, "all"), (2, "0", 52, 56, 80, "strict"), (3, "1", 52, 56, 60, "other"), (4, "0", 56, 52, 60, "reversed")],
        "section_id long, xway string, start_seg int, end_seg int, limit_mph int, label string",
    )
    out = section_control_fines(reports(east(1000, 28)), sections).collect()
    assert [(r.section_id, r.entry_time, r.exit_time) for r in out] == [(1, 30, 780)]


def test_section_at_the_first_segment_uses_itself_as_guard(spark, reports):
    rows = [(30 * i, "1", 70, "0", 1, 0, i // 2, 1000 + 2600 * i) for i in range(12)]
    sections = spark.createDataFrame([(9, "0", 0, 3, 10, "x")], "section_id long, xway string, start_seg int, end_seg int, limit_mph int, label string")
    out = section_control_fines(reports(rows), sections).collect()
    assert len(out) == 1 and out[0].entry_time == 0
