"""Speed radar: strictly above the limit, every offending report fined."""

import pytest

from roadwatch.plans.speed_radar import segment_set_reports, speed_fines


def test_exactly_the_limit_is_legal(reports):
    df = reports([(0, "1", 90, "0", 1, 0, 10, 52800), (30, "1", 91, "0", 1, 0, 10, 54000)])
    assert [tuple(r) for r in speed_fines(df).collect()] == [(30, "1", "0", 10, 0, 91)]


def test_westbound_and_repeats(reports):
    r = (30, "2", 100, "1", 2, 1, 20, 106000)
    out = speed_fines(reports([r, r])).collect()
    assert [tuple(x) for x in out] == [(30, "2", "1", 20, 1, 100)] * 2


def test_null_speed_never_fined_and_domains_unchecked(reports):
    df = reports([(0, "1", None, "0", 1, 0, 10, 1), (1, "007", 150, " 0", 9, 1, 120, -5)])
    assert [tuple(x) for x in speed_fines(df).collect()] == [(1, "007", " 0", 120, 1, 150)]


def test_raising_the_limit_never_adds_rows(reports):
    df = reports([(i, "v", s, "0", 1, 0, 1, 1) for i, s in enumerate([0, 60, 89, 90, 91, 95, 120])])
    counts = [speed_fines(df, limit).count() for limit in (60, 90, 100)]
    assert counts == sorted(counts, reverse=True)


def test_segment_set_keeps_rows_unchanged(reports):
    rows = [(0, "a", None, "0", None, 0, 52, 1), (1, "a", 3, "0", 1, 0, 53, 2), (2, "a", 3, "0", 1, 0, 56, 3)]
    out = segment_set_reports(reports(rows + rows[:1])).collect()
    assert sorted(tuple(x) for x in out) == sorted([rows[0], rows[0], rows[2]])


def test_speed_plan_has_no_exchange(reports):
    df = reports([(0, "1", 95, "0", 1, 0, 10, 1)])
    plan = speed_fines(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("limit", [90])
def test_filter_reaches_parquet_scan(spark, data_root, limit):
    from roadwatch.sources.tables import position_reports

    df = speed_fines(position_reports(spark, f"{data_root}/sf0.001"), limit)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(spd,90)" in plan
