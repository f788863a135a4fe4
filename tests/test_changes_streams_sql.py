"""Change-feed and streaming queries agree with plain DuckDB statements."""

from __future__ import annotations

import pytest

from strata.jobs import changes as ch
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "customers_after_changes": (ch.customers_after_changes, ch.CUSTOMERS_AFTER_CHANGES_SQL),
    "conformed_customers_from_changes": (ch.conformed_customers_from_changes,
                                         ch.CONFORMED_CUSTOMERS_FROM_CHANGES_SQL),
    "mirrored_customers": (ch.mirrored_customers, ch.MIRRORED_CUSTOMERS_SQL),
    "streamed_conformed_orders": (ch.streamed_conformed_orders, ch.STREAMED_CONFORMED_ORDERS_SQL),
    "streamed_sales_summary": (ch.streamed_sales_summary, ch.STREAMED_SALES_SUMMARY_SQL),
    "streamed_ticket_summary": (ch.streamed_ticket_summary, ch.STREAMED_TICKET_SUMMARY_SQL),
    "mirror_change_activity": (ch.mirror_change_activity, ch.MIRROR_CHANGE_ACTIVITY_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    raw_dir = data_dir(dataset)
    assert_same_rows(job(spark, raw_dir), raw_dir, sql)
