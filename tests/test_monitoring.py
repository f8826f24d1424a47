"""Reports on bars and forecasts in service, and the classifier on bars."""

import datetime as dt
import statistics

import pytest

from tickloom.plans import monitoring


@pytest.mark.parametrize("block", [1, 4, 100])
def test_missing_runs_do_not_depend_on_blocks(spark, block):
    places = spark.createDataFrame([("a", s) for s in (3, 4, 7, 8, 20)] + [("b", 5)], "name string, slot long")
    got = {tuple(r) for r in monitoring.missing_runs(places, ["name"], block).collect()}
    assert got == {("a", 5, 6), ("a", 9, 19)}
