"""Shared DuckDB statements that state the conformed and aggregate tables in plain SQL.

Queries' check statements are built from these common table expressions; they
run in DuckDB over the raw tables registered as views under their own names,
and tests compare each Spark query with its statement.
"""

from __future__ import annotations


def _initcap(x: str) -> str:
    """Title case per space-separated word (DuckDB has no initcap)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END"
    )


def _iso_date(x: str) -> str:
    return f"CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE)"


def _positive(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}) AND {x} > 0)"


CTE_SILVER = f"""
s_regions AS (
  SELECT region_id, geo, sales_region, country FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY geo ASC NULLS LAST,
      sales_region ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM regions) WHERE rn = 1),
s_products AS (
  SELECT product_id, product_name, category, CAST(list_price AS DOUBLE) AS list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
      category ASC NULLS LAST, list_price ASC NULLS LAST) AS rn FROM products) WHERE rn = 1),
s_customers_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, segment, industry, region_id, country, account_owner,
      created_date, sensitivity_tier,
      row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST,
      segment ASC NULLS LAST, industry ASC NULLS LAST, region_id ASC NULLS LAST,
      country ASC NULLS LAST, account_owner ASC NULLS LAST, created_date ASC NULLS LAST,
      sensitivity_tier ASC NULLS LAST) AS rn FROM customers) WHERE rn = 1),
s_customers AS (
  SELECT c.customer_id, {_initcap('c.customer_name')} AS customer_name, c.segment, c.industry,
    c.region_id, r.geo, r.sales_region, coalesce(c.country, r.country) AS country,
    c.account_owner, {_iso_date('c.created_date')} AS created_date, c.sensitivity_tier
  FROM s_customers_raw c LEFT JOIN s_regions r ON c.region_id = r.region_id),
s_orders_survivor AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct, sales_amount,
      channel, source_system, loaded_at,
      row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC NULLS LAST,
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST,
      quantity ASC NULLS LAST, discount_pct ASC NULLS LAST, sales_amount ASC NULLS LAST,
      channel ASC NULLS LAST, source_system ASC NULLS LAST) AS rn FROM sales_orders) WHERE rn = 1),
s_orders AS (
  SELECT order_id, customer_id, product_id, {_iso_date('order_date')} AS order_date,
    TRY_CAST(quantity AS INTEGER) AS quantity, CAST(discount_pct AS DOUBLE) AS discount_pct,
    CAST(sales_amount AS DOUBLE) AS sales_amount, channel, source_system, loaded_at
  FROM s_orders_survivor WHERE {_positive('sales_amount')}),
s_tickets AS (
  SELECT ticket_id, customer_id, {_iso_date('opened_date')} AS opened_date,
    {_iso_date('closed_date')} AS closed_date, priority, category,
    TRY_CAST(satisfaction_score AS INTEGER) AS satisfaction_score FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY customer_id ASC NULLS LAST,
      opened_date ASC NULLS LAST, closed_date ASC NULLS LAST, priority ASC NULLS LAST,
      category ASC NULLS LAST, satisfaction_score ASC NULLS LAST) AS rn FROM support_tickets)
  WHERE rn = 1),
s_customer_orders AS (
  SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.segment, c.industry, c.geo,
    c.sales_region, c.country, c.account_owner, c.sensitivity_tier, o.product_id, p.product_name,
    p.category, o.quantity, o.discount_pct, o.sales_amount, o.channel, o.source_system
  FROM s_orders o JOIN s_customers c ON o.customer_id = c.customer_id
  LEFT JOIN s_products p ON o.product_id = p.product_id)"""

CTE_GOLD = CTE_SILVER + """,
g_sales_summary AS (
  SELECT geo, sales_region, country, segment, industry, category,
    CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
    sum(sales_amount) AS total_sales, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT order_id) AS order_count, avg(discount_pct) AS average_discount_pct
  FROM s_customer_orders GROUP BY ALL),
g_order_summary AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(sales_amount) AS lifetime_sales,
    max(order_date) AS last_order_date FROM s_orders GROUP BY customer_id),
g_ticket_summary AS (
  SELECT customer_id, count(DISTINCT ticket_id) AS support_ticket_count,
    avg(satisfaction_score) AS average_satisfaction_score,
    count(*) FILTER (WHERE priority = 'Critical') AS critical_ticket_count
  FROM s_tickets GROUP BY customer_id),
g_customer_360 AS (
  SELECT c.*, coalesce(o.order_count, 0) AS order_count, coalesce(o.lifetime_sales, 0.0) AS lifetime_sales,
    o.last_order_date, coalesce(t.support_ticket_count, 0) AS support_ticket_count,
    t.average_satisfaction_score, coalesce(t.critical_ticket_count, 0) AS critical_ticket_count
  FROM s_customers c LEFT JOIN g_order_summary o ON c.customer_id = o.customer_id
  LEFT JOIN g_ticket_summary t ON c.customer_id = t.customer_id)"""


def with_silver(select: str) -> str:
    """A statement over the conformed tables (s_regions ... s_customer_orders).

    A statement starting with a comma adds its own common table expressions.
    """
    return f"WITH {CTE_SILVER}{select}" if select.startswith(",") else f"WITH {CTE_SILVER}\n{select}"


def with_gold(select: str) -> str:
    """A statement over conformed and aggregate tables (g_sales_summary, g_customer_360 ...).

    A statement starting with a comma adds its own common table expressions.
    """
    return f"WITH {CTE_GOLD}{select}" if select.startswith(",") else f"WITH {CTE_GOLD}\n{select}"


def mask_sql(x: str) -> str:
    """Three characters then four asterisks; three or fewer give the asterisks only."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) <= 3 THEN '****' "
        f"ELSE substr({x}, 1, 3) || '****' END"
    )


positive_sql = _positive
