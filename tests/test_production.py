"""The whole lake run from its sources, reports over stored tables, and SQL for one reader."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from strata.jobs import storage
from strata.jobs.governance import ANALYST
from strata.jobs.layers import Layers, StoredLayers
from strata.operators.changes import CUSTOMER_IMAGE, apply_changes
from strata.operators.policies import Principal
from strata.plans import gold, publish, refresh, silver
from strata.sources.lake import Lake
from strata.sources.raw import MissingTableError, RawTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_incremental import multiset


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    built = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    refresh.full_refresh(spark, RawTables(spark, data_dir("odd")), built)
    return built


def test_reports_are_the_same_from_stored_and_raw_tables(spark, lake):
    stored, derived = StoredLayers(lake), Layers(spark, data_dir("odd"))
    for name, (table, _) in publish.report_tables(stored.sales_summary, stored.customer_360).items():
        expected, _ = publish.report_tables(derived.sales_summary, derived.customer_360)[name]
        assert rounded(table) == rounded(expected), name
    for name in ("regions", "products", "customers", "orders", "tickets", "customer_orders", "executive_kpis"):
        assert getattr(stored, name).columns == getattr(derived, name).columns
    assert stored.known_orders.count() == derived.known_orders.count()


def rounded(table):
    return sorted((tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row) for row in table.collect()), key=repr)


def test_published_totals_agree(spark, lake):
    found = {row.table_name: row for row in publish.publish_reports(lake).collect()}
    assert len(found) == 10
    total = found["executive_summary"].total
    for name, times in (("sales_by_region", 1), ("sales_by_segment_share", 1), ("sales_trend", 2)):
        assert found[name].total == pytest.approx(times * total, rel=1e-9)
    assert found["slicer_values"].total is None
    assert all(lake.count(publish.REPORTS, name) == row.row_count for name, row in found.items())


def test_publishing_names_a_missing_table(spark, scratch_dir):
    with pytest.raises(MissingTableError, match="sales_summary"):
        publish.publish_reports(Lake(spark, scratch_dir))


def test_sql_for_an_analyst(spark, lake):
    assert_same_rows(storage.analyst_industry_shares(spark, data_dir("odd")), data_dir("odd"), storage.ANALYST_INDUSTRY_SHARES_SQL)
    reader = publish.open_to_reader(lake, ANALYST)
    # Another reader who may see everything gets a session of their own.
    other = publish.open_to_reader(lake, Principal.of("manager", "SalesManagers"))
    assert "sensitivity_tier" in other.table("customer_360").columns
    assert {row.country for row in reader.sql("SELECT DISTINCT country FROM customer_360").collect()} <= {"United States"}
    for text in ("SELECT sensitivity_tier FROM customer_360", "SELECT 1 FROM customer_360 WHERE sensitivity_tier = 'Public'"):
        with pytest.raises(AnalysisException, match="sensitivity_tier"):
            reader.sql(text)


def test_production_run_uses_mirrored_customers(spark):
    lay = Layers(spark, data_dir("odd"))
    current = apply_changes(silver.dedupe_customers(lay.raw.customers), lay.raw.customer_changes, ["customer_id"], CUSTOMER_IMAGE)
    expected = gold.customer_360_from_silver(silver.silver_customers(current, lay.regions), lay.orders, lay.tickets)
    assert multiset(storage.production_run(spark, data_dir("odd"))) == multiset(expected)
