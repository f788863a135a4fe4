"""Questions over time, billing and workload agree with plain DuckDB statements."""

from __future__ import annotations

import pytest
from strata.jobs.governance import ANALYST
from strata.jobs.layers import Layers
from strata.operators.measures import CUSTOMER_360, evaluate
from strata.operators.policies import DeniedColumnError
from tests.conftest import data_dir


def test_measures_of_a_reader(spark):
    profiles = Layers(spark, data_dir("sf0.001")).customer_360
    tables = {CUSTOMER_360: profiles}
    visible = evaluate(tables, ["customer_count"], reader=ANALYST).first().customer_count
    assert visible == profiles.where("country = 'United States'").count()
    with pytest.raises(DeniedColumnError):
        evaluate(tables, ["customer_count"], by=["sensitivity_tier"], reader=ANALYST)
    with pytest.raises(DeniedColumnError):
        evaluate(tables, ["customer_count"], filters={"sensitivity_tier": ["Public"]}, reader=ANALYST)
