"""Each query agrees with a plain DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from strata.jobs import aggregates as agg
from strata.jobs import conformed as conf
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "conformed_regions": (conf.conformed_regions, conf.CONFORMED_REGIONS_SQL),
    "conformed_products": (conf.conformed_products, conf.CONFORMED_PRODUCTS_SQL),
    "conformed_customers": (conf.conformed_customers, conf.CONFORMED_CUSTOMERS_SQL),
    "conformed_orders": (conf.conformed_orders, conf.CONFORMED_ORDERS_SQL),
    "conformed_support_tickets": (conf.conformed_support_tickets, conf.CONFORMED_SUPPORT_TICKETS_SQL),
    "conformed_customer_orders": (conf.conformed_customer_orders, conf.CONFORMED_CUSTOMER_ORDERS_SQL),
    "rejected_orders": (conf.rejected_orders, conf.REJECTED_ORDERS_SQL),
    "sales_summary_table": (agg.sales_summary_table, agg.SALES_SUMMARY_TABLE_SQL),
    "customer_order_totals": (agg.customer_order_totals, agg.CUSTOMER_ORDER_TOTALS_SQL),
    "customer_ticket_totals": (agg.customer_ticket_totals, agg.CUSTOMER_TICKET_TOTALS_SQL),
    "customer_profiles": (agg.customer_profiles, agg.CUSTOMER_PROFILES_SQL),
    "executive_snapshot": (agg.executive_snapshot, agg.EXECUTIVE_SNAPSHOT_SQL),
    "us_executive_snapshot": (agg.us_executive_snapshot, agg.US_EXECUTIVE_SNAPSHOT_SQL),
    "all_measures": (agg.all_measures, agg.ALL_MEASURES_SQL),
    "sliced_sales_measures": (agg.sliced_sales_measures, agg.SLICED_SALES_MEASURES_SQL),
    "distinct_vs_cell_customers": (agg.distinct_vs_cell_customers, agg.DISTINCT_VS_CELL_CUSTOMERS_SQL),
    "weighted_vs_model_averages": (agg.weighted_vs_model_averages, agg.WEIGHTED_VS_MODEL_AVERAGES_SQL),
    "region_sales": (agg.region_sales, agg.REGION_SALES_SQL),
    "yearly_monthly_sales": (agg.yearly_monthly_sales, agg.YEARLY_MONTHLY_SALES_SQL),
    "segment_sales_share": (agg.segment_sales_share, agg.SEGMENT_SALES_SHARE_SQL),
    "customer_detail_table": (agg.customer_detail_table, agg.CUSTOMER_DETAIL_TABLE_SQL),
    "sliced_customer_detail_table": (agg.sliced_customer_detail_table, agg.SLICED_CUSTOMER_DETAIL_TABLE_SQL),
    "industry_lifetime_sales": (agg.industry_lifetime_sales, agg.INDUSTRY_LIFETIME_SALES_SQL),
    "owner_lifetime_sales": (agg.owner_lifetime_sales, agg.OWNER_LIFETIME_SALES_SQL),
    "slicer_choices": (agg.slicer_choices, agg.SLICER_CHOICES_SQL),
    "industry_tickets": (agg.industry_tickets, agg.INDUSTRY_TICKETS_SQL),
    "support_detail_table": (agg.support_detail_table, agg.SUPPORT_DETAIL_TABLE_SQL),
    "region_sales_for_year": (agg.region_sales_for_year, agg.REGION_SALES_FOR_YEAR_SQL),
    "top_segment_by_sales_per_customer": (agg.top_segment_by_sales_per_customer,
                                          agg.TOP_SEGMENT_BY_SALES_PER_CUSTOMER_SQL),
    "top_customers_by_lifetime_sales": (agg.top_customers_by_lifetime_sales,
                                        agg.TOP_CUSTOMERS_BY_LIFETIME_SALES_SQL),
    "ranked_industries_by_tickets": (agg.ranked_industries_by_tickets, agg.RANKED_INDUSTRIES_BY_TICKETS_SQL),
    "least_satisfied_regions": (agg.least_satisfied_regions, agg.LEAST_SATISFIED_REGIONS_SQL),
    "month_calendar_sales": (agg.month_calendar_sales, agg.MONTH_CALENDAR_SALES_SQL),
    "display_kpis": (agg.display_kpis, agg.DISPLAY_KPIS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    raw_dir = data_dir(dataset)
    assert_same_rows(job(spark, raw_dir), raw_dir, sql)
