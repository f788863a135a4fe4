"""Sums and means keep all digits, in any order of rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import exact_mean, exact_sum


@pytest.mark.parametrize(
    "values, total",
    [
        ([4e-7, 4e-7], 8e-7),
        ([1e19, 1e19], 2e19),
        ([1e19, 0.25], 1e19),
        ([1e-20, 2e-20], 3e-20),
        ([-0.5, 1.25, None], 0.75),
        ([None], None),
    ],
)
def test_small_and_large_amounts(spark, values, total):
    found = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]
    assert found == total if total is None else math.isclose(found, total, rel_tol=1e-14)


def test_mean_of_a_rate_keeps_its_digits(spark):
    found = spark.createDataFrame([(1 / 30,)], "x double").agg(exact_mean("x")).first()[0]
    assert math.isclose(found, 1 / 30, rel_tol=1e-15)


def test_order_of_rows_does_not_matter(spark):
    rows = spark.range(20_000).select((F.rand(7) * 1000).alias("x"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    rows = rows.persist()
    sums = {rows.repartition(n).sortWithinPartitions(order).agg(exact_sum("x")).first()[0] for n, order in ((1, "a"), (5, "b"), (7, "x"))}
    rows.unpersist()
    assert len(sums) == 1
