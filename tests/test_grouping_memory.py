"""Reports are dealt out before they are grouped, so that a scan holds none of them."""

from roadwatch.operators.quality import report_domain_check
from roadwatch.plans.ramps import mixed_trajectories

COLUMNS = "time_s long, vid string, xway string, spd int, lane int, dir int, seg int, pos int"
ROWS = [(0, "a", "x", None, 1, 0, 1, 10), (0, "a", "x", None, 1, 0, 1, 10), (0, "a", "x", 5, 1, 0, 1, 20), (30, "b", "x", 5, 1, 0, 1, 20)]


def _grouped_in_the_scan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "HashAggregate" in plan[plan.rindex("Exchange") :]


def test_repeated_rows_are_counted_after_they_moved(spark):
    checked = report_domain_check(spark.createDataFrame(ROWS, COLUMNS))
    assert {r.rule: r.violations for r in checked.collect()}["repeated_row"] == 1
    assert not _grouped_in_the_scan(checked)


def test_seconds_are_grouped_after_they_moved(spark):
    mixed = mixed_trajectories(spark.createDataFrame(ROWS, COLUMNS))
    assert [tuple(r) for r in mixed.collect()] == [("a", "x", 0)]
    assert not _grouped_in_the_scan(mixed)
