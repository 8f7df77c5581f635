"""File names, number formats and refused outputs of the batch jobs."""

import os

import pytest

from roadwatch.plans.jobs import alert_lines, run_detectors
from roadwatch.sources.feed_files import read_feed_lines


def test_file_names_with_spaces_and_signs(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in put")
    for name in ("c 0/pos-1.csv", "a+b%20/pos-2.csv"):
        os.makedirs(os.path.dirname(os.path.join(root, name)))
        with open(os.path.join(root, name), "w") as f:
            f.write("x\n")
    assert {r.feed_file for r in read_feed_lines(spark, root).collect()} == {"c 0/pos-1.csv", "a+b%20/pos-2.csv"}


def test_large_speeds_are_written_without_exponent(spark):
    speeds = [4.5e9, 12345678.9, 61.25, 1e7]
    lines = alert_lines(spark.createDataFrame([(s,) for s in speeds], "avg_mph double")).collect()
    assert [r.value for r in lines] == ["4500000000.0", "12345678.9", "61.25", "10000000.0"]


def test_nothing_is_written_if_one_output_exists(spark, scratch_dir, reports):
    os.makedirs(os.path.join(scratch_dir, "accidents.csv"))
    with pytest.raises(FileExistsError):
        run_detectors(reports([(0, "1", 95, "0", 1, 0, 5, 100)]), scratch_dir)
    assert os.listdir(scratch_dir) == ["accidents.csv"]
