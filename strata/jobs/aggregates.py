"""Aggregate-layer jobs, report visuals and business questions over one raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.duckdb_sql import with_gold
from strata.jobs.layers import Layers
from strata.operators.measures import SALES_SUMMARY, evaluate
from strata.plans import gold, reports

# The question "sales by region this year" is asked for this year.
QUESTION_YEAR = 2025
# Number of customers in the top-customers question.
TOP_CUSTOMERS = 5
# Number of regions in the lowest-satisfaction question.
LOWEST_REGIONS = 3
# Slicer selections of the sliced customer table and the measure evaluation.
SLICED_COUNTRIES = ["United States", "Germany"]
SLICED_SEGMENTS = ["Enterprise", "SMB"]
EVALUATION_FILTERS = {"segment": ["Enterprise", "SMB"], "sales_month": [11, 12, None]}
EVALUATION_BY = ["geo", "sales_year"]


def sales_summary_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales summary by geography, segment, industry and product category."""
    return Layers(spark, raw_dir).sales_summary


def customer_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer order totals from conformed orders."""
    return Layers(spark, raw_dir).order_summary


def customer_ticket_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer support totals from conformed tickets."""
    return Layers(spark, raw_dir).ticket_summary


def customer_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One profile row per conformed customer with order and support totals."""
    return Layers(spark, raw_dir).customer_360


def executive_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row executive snapshot over the customer profiles."""
    return Layers(spark, raw_dir).executive_kpis


def us_executive_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The executive snapshot recomputed over United States customers only."""
    c360 = Layers(spark, raw_dir).customer_360
    return gold.executive_kpis(c360.filter(F.col("country") == F.lit("United States")))


def all_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All ten model measures in one row, each on its home table."""
    lay = Layers(spark, raw_dir)
    return reports.executive_summary(lay.sales_summary, lay.customer_360)


def sliced_sales_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales measures by geo and year under segment and month slicers."""
    ss = Layers(spark, raw_dir).sales_summary
    return evaluate(
        {SALES_SUMMARY: ss},
        ["total_sales", "active_customers", "order_count", "average_sales_per_customer", "average_discount_pct"],
        by=EVALUATION_BY,
        filters=EVALUATION_FILTERS,
    )


def distinct_vs_cell_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """True distinct buyers per segment and year beside the summed cell counts."""
    lay = Layers(spark, raw_dir)
    return reports.true_active_customers(gold.customer_cells(gold.month_totals(lay.orders), lay.customers, lay.products))


def estimated_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per segment and year."""
    return reports.approx_active_customers(Layers(spark, raw_dir).known_orders)


def weighted_vs_model_averages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weighted discount and satisfaction beside the model's means of means."""
    lay = Layers(spark, raw_dir)
    return reports.weighted_averages(lay.known_orders, lay.sales_summary, lay.tickets, lay.customers,
                                     lay.customer_360)


def region_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column chart: total sales by sales region."""
    return reports.sales_by_region(Layers(spark, raw_dir).sales_summary)


def yearly_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line chart: sales by year and by year and month."""
    return reports.sales_trend(Layers(spark, raw_dir).sales_summary)


def segment_sales_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Donut chart: sales by segment and share."""
    return reports.sales_by_segment_share(Layers(spark, raw_dir).sales_summary)


def customer_detail_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Detail table by customer name, segment, industry and country."""
    return reports.customer_table(Layers(spark, raw_dir).customer_360)


def sliced_customer_detail_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Detail table under country and segment slicers."""
    return reports.customer_table(
        Layers(spark, raw_dir).customer_360, {"country": SLICED_COUNTRIES, "segment": SLICED_SEGMENTS}
    )


def industry_lifetime_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bar chart: lifetime sales by industry."""
    return reports.lifetime_by(Layers(spark, raw_dir).customer_360, "industry")


def owner_lifetime_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bar chart: lifetime sales by account owner."""
    return reports.lifetime_by(Layers(spark, raw_dir).customer_360, "account_owner")


def slicer_choices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Slicer choices for country and segment."""
    return reports.slicer_values(Layers(spark, raw_dir).customer_360)


def industry_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bar chart: support tickets by industry."""
    return reports.tickets_by(Layers(spark, raw_dir).customer_360, "industry")


def support_detail_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Support table with plain columns."""
    return reports.support_detail(Layers(spark, raw_dir).customer_360)


def region_sales_for_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Question: sales by region in the given year."""
    return reports.sales_by_region_for_year(Layers(spark, raw_dir).sales_summary, QUESTION_YEAR)


def top_segment_by_sales_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Question: the segment with the highest average sales per customer."""
    return reports.best_segment(Layers(spark, raw_dir).sales_summary)


def top_customers_by_lifetime_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Question: the top customers by lifetime sales."""
    return reports.top_customers(Layers(spark, raw_dir).customer_360, TOP_CUSTOMERS)


def ranked_industries_by_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Question: industries ranked by support tickets."""
    return reports.industries_by_tickets(Layers(spark, raw_dir).customer_360)


def least_satisfied_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Question: sales regions with the lowest mean satisfaction."""
    return reports.lowest_satisfaction_regions(Layers(spark, raw_dir).customer_360, LOWEST_REGIONS)


def month_calendar_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales over a gap-free month calendar."""
    return reports.monthly_sales_calendar(Layers(spark, raw_dir).sales_summary)


def display_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The executive measures as display text."""
    lay = Layers(spark, raw_dir)
    return reports.formatted_kpis(reports.executive_summary(lay.sales_summary, lay.customer_360))


_EXEC = """
SELECT * FROM
 (SELECT sum(total_sales) AS total_sales, CAST(sum(active_customers) AS BIGINT) AS active_customers,
    CAST(sum(order_count) AS BIGINT) AS order_count,
    sum(total_sales) / NULLIF(sum(active_customers), 0) AS average_sales_per_customer,
    avg(average_discount_pct) AS average_discount_pct FROM g_sales_summary) a,
 (SELECT sum(lifetime_sales) AS lifetime_sales, CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets,
    avg(average_satisfaction_score) AS average_satisfaction,
    CAST(sum(critical_ticket_count) AS BIGINT) AS critical_tickets,
    count(DISTINCT customer_id) AS customer_count FROM g_customer_360) b"""

SALES_SUMMARY_TABLE_SQL = with_gold("SELECT * FROM g_sales_summary")
CUSTOMER_ORDER_TOTALS_SQL = with_gold("SELECT * FROM g_order_summary")
CUSTOMER_TICKET_TOTALS_SQL = with_gold("SELECT * FROM g_ticket_summary")
CUSTOMER_PROFILES_SQL = with_gold("SELECT * FROM g_customer_360")
_KPIS = """SELECT count(DISTINCT customer_id) AS total_customers, sum(lifetime_sales) AS total_sales,
  CAST(sum(order_count) AS BIGINT) AS total_orders, CAST(sum(support_ticket_count) AS BIGINT) AS total_support_tickets,
  avg(average_satisfaction_score) AS average_satisfaction_score FROM g_customer_360"""
EXECUTIVE_SNAPSHOT_SQL = with_gold(_KPIS)
US_EXECUTIVE_SNAPSHOT_SQL = with_gold(_KPIS + " WHERE country = 'United States'")
ALL_MEASURES_SQL = with_gold(_EXEC)
SLICED_SALES_MEASURES_SQL = with_gold("""
SELECT geo, sales_year, sum(total_sales) AS total_sales, CAST(sum(active_customers) AS BIGINT) AS active_customers,
  CAST(sum(order_count) AS BIGINT) AS order_count,
  sum(total_sales) / NULLIF(sum(active_customers), 0) AS average_sales_per_customer,
  avg(average_discount_pct) AS average_discount_pct
FROM g_sales_summary WHERE segment IN ('Enterprise', 'SMB') AND (sales_month IN (11, 12) OR sales_month IS NULL)
GROUP BY geo, sales_year""")
DISTINCT_VS_CELL_CUSTOMERS_SQL = with_gold("""
SELECT a.segment, a.sales_year, a.distinct_customers, b.cell_customer_sum FROM
 (SELECT segment, CAST(year(order_date) AS INTEGER) AS sales_year, count(DISTINCT customer_id) AS distinct_customers
  FROM s_customer_orders GROUP BY ALL) a
 JOIN (SELECT segment, sales_year, CAST(sum(active_customers) AS BIGINT) AS cell_customer_sum
  FROM g_sales_summary GROUP BY ALL) b
 ON a.segment IS NOT DISTINCT FROM b.segment AND a.sales_year IS NOT DISTINCT FROM b.sales_year""")
WEIGHTED_VS_MODEL_AVERAGES_SQL = with_gold("""
SELECT (SELECT avg(discount_pct) FROM s_customer_orders) AS weighted_discount_pct,
  (SELECT avg(average_discount_pct) FROM g_sales_summary) AS cell_mean_discount_pct,
  (SELECT avg(satisfaction_score) FROM s_tickets WHERE customer_id IN (SELECT customer_id FROM s_customers))
    AS ticket_weighted_satisfaction,
  (SELECT avg(average_satisfaction_score) FROM g_customer_360) AS customer_mean_satisfaction""")
REGION_SALES_SQL = with_gold("SELECT sales_region, sum(total_sales) AS total_sales FROM g_sales_summary GROUP BY 1")
YEARLY_MONTHLY_SALES_SQL = with_gold("""
SELECT 'year' AS level, sales_year, CAST(NULL AS INTEGER) AS sales_month, sum(total_sales) AS total_sales
FROM g_sales_summary GROUP BY sales_year
UNION ALL
SELECT 'month', sales_year, sales_month, sum(total_sales) FROM g_sales_summary GROUP BY sales_year, sales_month""")
SEGMENT_SALES_SHARE_SQL = with_gold("""
SELECT segment, total_sales, total_sales / NULLIF(sum(total_sales) OVER (), 0) AS share FROM
 (SELECT segment, sum(total_sales) AS total_sales FROM g_sales_summary GROUP BY segment)""")
_TABLE = """SELECT customer_name, segment, industry, country, sum(lifetime_sales) AS lifetime_sales,
  CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets, avg(average_satisfaction_score) AS average_satisfaction
FROM g_customer_360 {where} GROUP BY customer_name, segment, industry, country"""
CUSTOMER_DETAIL_TABLE_SQL = with_gold(_TABLE.format(where=""))
SLICED_CUSTOMER_DETAIL_TABLE_SQL = with_gold(_TABLE.format(
    where="WHERE country IN ('United States', 'Germany') AND segment IN ('Enterprise', 'SMB')"))
INDUSTRY_LIFETIME_SALES_SQL = with_gold(
    "SELECT industry, sum(lifetime_sales) AS lifetime_sales FROM g_customer_360 GROUP BY 1")
OWNER_LIFETIME_SALES_SQL = with_gold(
    "SELECT account_owner, sum(lifetime_sales) AS lifetime_sales FROM g_customer_360 GROUP BY 1")
SLICER_CHOICES_SQL = with_gold("""
SELECT DISTINCT 'country' AS slicer, country AS value FROM g_customer_360
UNION SELECT DISTINCT 'segment', segment FROM g_customer_360""")
INDUSTRY_TICKETS_SQL = with_gold(
    "SELECT industry, CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets FROM g_customer_360 GROUP BY 1")
SUPPORT_DETAIL_TABLE_SQL = with_gold("""
SELECT DISTINCT customer_name, support_ticket_count, critical_ticket_count, sensitivity_tier FROM g_customer_360""")
REGION_SALES_FOR_YEAR_SQL = with_gold(f"""
SELECT sales_region, sum(total_sales) AS total_sales FROM g_sales_summary WHERE sales_year = {QUESTION_YEAR}
GROUP BY 1""")
TOP_SEGMENT_BY_SALES_PER_CUSTOMER_SQL = with_gold("""
SELECT segment, sum(total_sales) / NULLIF(sum(active_customers), 0) AS average_sales_per_customer
FROM g_sales_summary GROUP BY segment ORDER BY 2 DESC NULLS LAST, segment ASC NULLS LAST LIMIT 1""")
TOP_CUSTOMERS_BY_LIFETIME_SALES_SQL = with_gold(f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_sales DESC, customer_id) AS INTEGER) AS rank, customer_id,
  customer_name, lifetime_sales FROM g_customer_360 ORDER BY lifetime_sales DESC, customer_id LIMIT {TOP_CUSTOMERS}""")
RANKED_INDUSTRIES_BY_TICKETS_SQL = with_gold("""
SELECT CAST(row_number() OVER (ORDER BY support_tickets DESC, industry ASC NULLS LAST) AS INTEGER) AS rank,
  industry, support_tickets FROM
 (SELECT industry, CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets FROM g_customer_360 GROUP BY 1)""")
LEAST_SATISFIED_REGIONS_SQL = with_gold(f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY average_satisfaction ASC NULLS LAST, sales_region) AS INTEGER)
  AS rank, sales_region, average_satisfaction FROM
 (SELECT sales_region, avg(average_satisfaction_score) AS average_satisfaction FROM g_customer_360
  WHERE sales_region IS NOT NULL GROUP BY 1)) WHERE rank <= {LOWEST_REGIONS}""")
MONTH_CALENDAR_SALES_SQL = with_gold("""
SELECT CAST(year(m) AS INTEGER) AS sales_year, CAST(month(m) AS INTEGER) AS sales_month,
  coalesce(s.total_sales, 0.0) AS total_sales, CAST(coalesce(s.order_count, 0) AS BIGINT) AS order_count
FROM (SELECT unnest(generate_series(min(make_date(sales_year, sales_month, 1)),
        max(make_date(sales_year, sales_month, 1)), INTERVAL 1 MONTH)) AS m
      FROM g_sales_summary WHERE sales_year IS NOT NULL AND sales_month IS NOT NULL) cal
LEFT JOIN (SELECT sales_year, sales_month, sum(total_sales) AS total_sales, sum(order_count) AS order_count
  FROM g_sales_summary GROUP BY 1, 2) s
 ON year(cal.m) = s.sales_year AND month(cal.m) = s.sales_month""")


def _display_sql() -> str:
    from strata.operators.measures import MEASURE_ORDER, MEASURES

    def fmt(style: str) -> str:
        if style == "currency":
            return ("CASE WHEN value IS NULL THEN NULL WHEN round(value) < 0 "
                    "THEN '($' || format('{:,.0f}', abs(round(value))) || ')' "
                    "ELSE '$' || format('{:,.0f}', abs(round(value))) END")
        if style == "count":
            return "format('{:,.0f}', round(value))"
        if style == "percent":
            return "format('{:,.1f}', round(value * 100, 1)) || '%'"
        return "format('{:,.1f}', round(value, 1))"

    rows = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value, '{MEASURES[m].style}' AS style FROM e"
        for m in MEASURE_ORDER)
    cases = " ".join(f"WHEN '{st}' THEN {fmt(st)}" for st in ("currency", "count", "percent", "decimal"))
    return with_gold(f""",
e AS ({_EXEC}),
long AS ({rows})
SELECT measure, value, CASE style {cases} END AS display FROM long""")


DISPLAY_KPIS_SQL = _display_sql()
