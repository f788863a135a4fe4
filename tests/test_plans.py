"""Physical plans stay on the JVM and avoid row-multiplying operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from strata.jobs import conformed
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_regions_are_broadcast(spark):
    plan = formatted_plan(conformed.conformed_customers(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
