"""Accident reporter and stop analyses on hand-built trajectories."""

import pytest

from roadwatch.plans.accidents import accidents, stationary_frames_any_speed, stop_count_frames, stop_episodes


def stops(times, pos=306000, seg=51, spd=0, vid="3", xway="0", d=1):
    pos = pos if isinstance(pos, list) else [pos] * len(times)
    seg = seg if isinstance(seg, list) else [seg] * len(times)
    spd = spd if isinstance(spd, list) else [spd] * len(times)
    d = d if isinstance(d, list) else [d] * len(times)
    return [(t, vid, s, xway, 0, di, sg, p) for t, s, di, sg, p in zip(times, spd, d, seg, pos)]


def alerts(reports, rows, bucket_s=3600):
    return sorted((r.start_time, r.end_time) for r in accidents(reports(rows), bucket_s=bucket_s).collect())


@pytest.mark.parametrize("bucket_s", [3600, 45, 1])
def test_c1_five_stops_give_two_alerts(reports, bucket_s):
    assert alerts(reports, stops([900, 930, 960, 990, 1020]), bucket_s) == [(900, 990), (930, 1020)]


def test_c2_too_few(reports):
    assert alerts(reports, stops([0, 30, 60])) == []


def test_c3_moving_reports_do_not_count(reports):
    assert alerts(reports, stops([0, 30, 60, 90], spd=5)) == []


def test_c4_moving_report_does_not_break_a_run(reports):
    assert alerts(reports, stops([0, 30, 60, 90, 120], spd=[0, 0, 5, 0, 0])) == [(0, 120)]


@pytest.mark.parametrize("bucket_s", [3600, 100])
def test_c5_long_silence(reports, bucket_s):
    assert alerts(reports, stops([0, 30, 60, 9000]), bucket_s) == [(0, 9000)]


def test_c6_creep_breaks(reports):
    assert alerts(reports, stops([0, 30, 60, 90], pos=[100, 100, 101, 100])) == []


def test_c7_direction_is_part_of_the_key(reports):
    assert alerts(reports, stops([0, 30, 60, 90], d=[0, 0, 1, 1])) == []


@pytest.mark.parametrize("bucket_s", [3600, 1])
def test_c8_duplicates_count(reports, bucket_s):
    assert alerts(reports, stops([0, 0, 30, 30]), bucket_s) == [(0, 30)]


def test_c9_segment_of_fourth_report(reports):
    out = accidents(reports(stops([0, 30, 60, 90], seg=[7, 7, 7, 8]))).collect()
    assert [(r.start_time, r.end_time, r.seg) for r in out] == [(0, 90, 8)]


def test_c10_order_is_by_time_not_file(reports):
    assert alerts(reports, stops([30, 0, 60, 90])) == [(0, 90)]


@pytest.mark.parametrize("m", [0, 1, 3, 4, 7, 12])
def test_run_of_m_gives_m_minus_three(reports, m):
    rows = stops([10 * i for i in range(m)])
    assert len(alerts(reports, rows, bucket_s=25)) == max(0, m - 3)


def test_many_copies_are_expanded(reports):
    rows = stops([5] * 9)
    assert alerts(reports, rows, bucket_s=2) == [(5, 5)] * 6


def test_frames_and_episodes_agree_with_alerts(reports):
    rows = stops([0, 30, 60, 90, 120, 150, 500, 530, 560, 590], pos=[1, 1, 1, 1, 1, 2, 2, 2, 2, 1])
    rows += stops([5, 6, 7, 8], vid="0")
    df = reports(rows)
    frames = stop_count_frames(df, bucket_s=50).collect()
    assert len(frames) == len(rows)
    full = sorted((r.frame_start, r.time_s) for r in frames if r.frame_size == 4 and r.frame_same_pos)
    assert full == alerts(reports, rows, bucket_s=50)
    ep = stop_episodes(df, bucket_s=50).collect()
    assert sum(r.alerts for r in ep) == len(full)
    assert sorted((r.vid, r.pos, r.start_time, r.end_time, r.n_reports) for r in ep) == [
        ("0", 306000, 5, 8, 4), ("3", 1, 0, 120, 5), ("3", 2, 150, 560, 4)
    ]


def test_frame_sizes_and_starts(reports):
    out = stop_count_frames(reports(stops([0, 30, 60, 90], pos=[1, 2, 2, 2]))).collect()
    got = sorted((r.time_s, r.frame_size, r.frame_start, r.frame_same_pos) for r in out)
    assert got == [(0, 1, 0, True), (30, 2, 0, False), (60, 3, 0, False), (90, 4, 0, False)]


def test_any_speed_frames_include_every_accident(reports):
    rows = stops([0, 30, 60, 90, 120], spd=[0, 7, 0, 0, None])
    df = reports(rows)
    assert alerts(reports, rows) == []
    anys = sorted((r.start_time, r.end_time) for r in stationary_frames_any_speed(df).collect())
    assert anys == [(0, 90), (30, 120)]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 6])
def test_frames_of_any_length_match_a_plain_search(reports, n):
    rows = stops([0, 0, 1, 1, 1, 2, 3, 3, 4, 40, 41, 42, 90, 91], pos=[5, 5, 5, 5, 6, 6, 6, 6, 6, 6, 6, 6, 6, 7])
    rows += stops([1, 2, 3, 4, 5], vid="0", pos=9) + stops([7] * 11, vid="0", pos=9)
    wanted, runs = [], []
    for vid in ("0", "3"):
        own = sorted((t, p) for t, v, _, _, _, _, _, p in rows if v == vid)
        wanted += [(own[i][0], own[i + n - 1][0], vid, own[i][1]) for i in range(len(own) - n + 1)
                   if len({p for _, p in own[i : i + n]}) == 1]
        begins = [i for i in range(len(own)) if i == 0 or own[i][1] != own[i - 1][1]] + [len(own)]
        runs += [(vid, own[a][1], own[a][0], own[b - 1][0], b - a, b - a - n + 1) for a, b in zip(begins, begins[1:]) if b - a >= n]
    for bucket_s in (3600, 60, 2, 1):
        got = sorted((r.start_time, r.end_time, r.vid, r.pos) for r in accidents(reports(rows), n, bucket_s).collect())
        assert got == sorted(wanted)
        episodes = stop_episodes(reports(rows), n, bucket_s).collect()
        assert sorted((r.vid, r.pos, r.start_time, r.end_time, r.n_reports, r.alerts) for r in episodes) == sorted(runs)
        assert stop_count_frames(reports(rows), n, bucket_s).count() == len(rows)


def test_ordinary_rows_are_shuffled_three_times_at_most(reports):
    """Once to count copies, once into time buckets, and the edges of the buckets once more."""
    df = accidents(reports(stops([0, 30, 60, 90])))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Join" not in plan and "ReusedExchange" in plan
    assert plan.count("- Exchange ") <= 3
