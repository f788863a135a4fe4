"""Questions about customers over time, billing, support workload and readers' measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.duckdb_sql import with_gold, with_silver
from strata.jobs.governance import PERSONAS
from strata.jobs.layers import Layers
from strata.operators.changes import CUSTOMER_IMAGE
from strata.operators.measures import CUSTOMER_360, MEASURE_ORDER, SALES_SUMMARY, evaluate_for_readers
from strata.plans import history, operations
from strata.plans.silver import dedupe_customers


def customer_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every state each customer has been in, with the time span in which it held."""
    raw = Layers(spark, raw_dir).raw
    return history.customer_history(dedupe_customers(raw.customers), raw.customer_changes)


def credited_owner_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by account owner on the order day, beside sales by present owner."""
    lay = Layers(spark, raw_dir)
    return history.owner_sales_credit(lay.orders, dedupe_customers(lay.raw.customers), lay.raw.customer_changes)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share and sales of customers who order again, by month of first purchase."""
    return history.customer_retention(Layers(spark, raw_dir).known_orders)


def mispriced_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose amount disagrees with list price, quantity and discount, or can't be checked."""
    lay = Layers(spark, raw_dir)
    return operations.order_price_audit(lay.orders, lay.products)


def ticket_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tickets opened, closed and still open per category and month."""
    return operations.support_backlog(Layers(spark, raw_dir).tickets)


def persona_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All measures by segment as each persona gets them."""
    lay = Layers(spark, raw_dir)
    tables = {SALES_SUMMARY: lay.sales_summary, CUSTOMER_360: lay.customer_360}
    return evaluate_for_readers(tables, PERSONAS, ["segment"]).select("reader", "segment", *MEASURE_ORDER)


_IMAGE = ", ".join(CUSTOMER_IMAGE)
_SPANS = f""",
spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY seq ASC NULLS FIRST) AS valid_to FROM (
    SELECT {_IMAGE}, 'S' AS op, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM s_customers_raw
    UNION ALL
    SELECT DISTINCT ON (customer_id, seq) {_IMAGE}, op, seq, commit_ts FROM customer_changes))"""
CUSTOMER_STATES_SQL = with_silver(f"""{_SPANS}
SELECT {_IMAGE}, seq, valid_from, valid_to FROM spans WHERE op <> 'D'""")
CREDITED_OWNER_SALES_SQL = with_silver(f"""{_SPANS},
credited AS (
  SELECT o.sales_amount, (SELECT arg_max(CASE WHEN s.op <> 'D' THEN {{'o': s.account_owner}} ELSE {{'o': NULL}} END,
      coalesce(s.seq, -1)) FROM spans s
    WHERE s.customer_id = o.customer_id AND o.order_date IS NOT NULL
      AND (s.op = 'S' OR s.valid_from <= timezone('UTC', CAST(o.order_date AS TIMESTAMP)))).o AS owner FROM s_orders o),
present AS (
  SELECT o.sales_amount, s.account_owner AS owner FROM s_orders o
  LEFT JOIN spans s ON s.customer_id = o.customer_id AND s.valid_to IS NULL AND s.op <> 'D')
SELECT owner AS account_owner, sum(CASE WHEN past THEN sales_amount ELSE 0 END) AS credited_sales,
  count(*) FILTER (WHERE past) AS credited_orders, sum(CASE WHEN past THEN 0 ELSE sales_amount END) AS present_sales,
  count(*) FILTER (WHERE NOT past) AS present_orders
FROM (SELECT *, true AS past FROM credited UNION ALL SELECT *, false FROM present) GROUP BY owner""")
COHORT_RETENTION_SQL = with_silver(""",
dated AS (
  SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
  FROM s_customer_orders WHERE order_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM dated GROUP BY cohort)
SELECT CAST(d.cohort AS DATE) AS cohort_month, CAST(date_diff('month', d.cohort, d.order_date) AS INTEGER) AS months_since,
  any_value(s.size) AS cohort_size, count(DISTINCT d.customer_id) AS active_customers,
  count(DISTINCT d.customer_id) / any_value(s.size) AS retention, sum(d.sales_amount) AS total_sales
FROM dated d JOIN sizes s USING (cohort) GROUP BY 1, 2""")
MISPRICED_ORDERS_SQL = with_silver(""",
priced AS (
  SELECT o.*, CASE WHEN isfinite(p.list_price) AND o.quantity IS NOT NULL AND isfinite(o.discount_pct)
    THEN p.list_price * o.quantity * (1 - o.discount_pct) END AS expected_amount
  FROM s_orders o LEFT JOIN s_products p USING (product_id))
SELECT order_id, customer_id, product_id, sales_amount, expected_amount,
  CASE WHEN expected_amount IS NULL THEN 'unpriced' WHEN sales_amount > expected_amount THEN 'over' ELSE 'under' END AS finding
FROM priced WHERE expected_amount IS NULL OR abs(sales_amount - expected_amount) > 0.01""")
TICKET_BACKLOG_SQL = with_silver(""",
dated AS (
  SELECT category, opened_date, CASE WHEN closed_date IS NOT NULL THEN greatest(closed_date, opened_date) END AS closed_date
  FROM s_tickets WHERE opened_date IS NOT NULL),
months AS (
  SELECT category, date_trunc('month', opened_date) AS month FROM dated
  UNION SELECT category, date_trunc('month', closed_date) FROM dated WHERE closed_date IS NOT NULL)
SELECT m.category, CAST(m.month AS DATE) AS month,
  count(*) FILTER (WHERE date_trunc('month', d.opened_date) = m.month) AS opened,
  count(*) FILTER (WHERE date_trunc('month', d.closed_date) = m.month) AS closed,
  count(*) FILTER (WHERE d.opened_date < m.month + INTERVAL 1 MONTH
    AND (d.closed_date IS NULL OR d.closed_date >= m.month + INTERVAL 1 MONTH)) AS open_at_end,
  avg(date_diff('day', d.opened_date, d.closed_date)) FILTER (WHERE date_trunc('month', d.closed_date) = m.month)
    AS average_days_to_close
FROM months m JOIN dated d ON d.category IS NOT DISTINCT FROM m.category GROUP BY m.category, m.month""")
PERSONA_MEASURES_SQL = with_gold(""",
readers AS (SELECT unnest(['manager', 'admin', 'analyst', 'guest', 'mixed']) AS reader),
sales AS (
  SELECT segment, sum(total_sales) AS total_sales, CAST(sum(active_customers) AS BIGINT) AS active_customers,
    CAST(sum(order_count) AS BIGINT) AS order_count, sum(total_sales) / sum(active_customers) AS average_sales_per_customer,
    avg(average_discount_pct) AS average_discount_pct FROM g_sales_summary GROUP BY segment),
profiles AS (
  SELECT r.reader, c.segment, sum(lifetime_sales) AS lifetime_sales, CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets,
    avg(average_satisfaction_score) AS average_satisfaction, CAST(sum(critical_ticket_count) AS BIGINT) AS critical_tickets,
    count(*) AS customer_count
  FROM readers r JOIN g_customer_360 c ON r.reader NOT IN ('analyst', 'guest') OR c.country = 'United States' GROUP BY ALL),
keys AS (SELECT reader, segment FROM readers, sales UNION SELECT reader, segment FROM profiles)
SELECT k.reader, k.segment, s.* EXCLUDE (segment), p.* EXCLUDE (reader, segment) FROM keys k
LEFT JOIN sales s ON s.segment IS NOT DISTINCT FROM k.segment
LEFT JOIN profiles p ON p.reader = k.reader AND p.segment IS NOT DISTINCT FROM k.segment""")
