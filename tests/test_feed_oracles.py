"""Whole-table queries compared with DuckDB texts that state what they return."""

import pytest

from roadwatch.operators import quality
from roadwatch.plans import accidents, feeds, jobs
from tests.compare import assert_same_rows, duckdb_rows


def test_table_job_writes_three_outputs(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    from roadwatch.sources.tables import position_reports

    out = jobs.detect_from_report_table(spark, position_reports(spark, data_dir), scratch_dir)
    assert_same_rows(out, duckdb_rows(data_dir, jobs.DETECT_FROM_REPORT_TABLE_SQL))
    for name in ("speedfines.csv", "avgspeedfines.csv", "accidents.csv"):
        back = jobs.read_alerts_csv(spark, scratch_dir, name)
        assert back.count() == out.filter(out.output == name).count()
    with pytest.raises(Exception):
        jobs.detect_from_report_table(spark, position_reports(spark, data_dir), scratch_dir)


def test_domain_check_has_all_rules(spark, data_root):
    rules = [r.rule for r in feeds.report_domain_check_from_table(spark, f"{data_root}/odd").collect()]
    assert sorted(rules) == sorted(quality.DOMAIN_RULES)
