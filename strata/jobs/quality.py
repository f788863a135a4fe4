"""Quality jobs over the raw tables: repeated keys, declared-key violations and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import quality as q
from strata.sources.raw import RAW_TABLES, SOURCE_TABLES, RawTables, raw_columns, raw_path, raw_schema

# The declared key (first column) of each source table.
SOURCE_KEYS = {
    "regions": "region_id",
    "products": "product_id",
    "customers": "customer_id",
    "sales_orders": "order_id",
    "support_tickets": "ticket_id",
}
# Columns allowed to be NULL at the source, besides the landing time.
NULLABLE = {"closed_date", "satisfaction_score", "loaded_at"}
# Declared references: (child table, column, parent table).
REFERENCES = [
    ("customers", "region_id", "regions"),
    ("sales_orders", "customer_id", "customers"),
    ("support_tickets", "customer_id", "customers"),
    ("sales_orders", "product_id", "products"),
]


def repeated_source_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys occurring more than once in each source table, and whether copies disagree."""
    raw = RawTables(spark, raw_dir)
    return q.duplicate_keys_report({t: raw[t] for t in SOURCE_KEYS}, SOURCE_KEYS)


def declared_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of duplicate keys, NULLs in required columns and orphan references."""
    raw = RawTables(spark, raw_dir)
    parts = []
    for t in SOURCE_TABLES:
        df = raw[t]
        required = [c for c in df.columns if c not in NULLABLE]
        parts.append(q.table_checks(df, t, SOURCE_KEYS[t], required))
    for child, column, parent in REFERENCES:
        parts.append(q.orphans(raw[child], child, column, raw[parent], SOURCE_KEYS[parent]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_schema_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected against found columns and types of every raw table, with value counts."""
    parts = [q.schema_check(spark, t, raw_path(raw_dir, t), raw_schema(t)) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
  count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1"""


def _dup_rows_sql(table: str, key: str) -> str:
    # Whole rows are grouped with GROUP BY ALL over every column.
    return _dup_sql(table, key).replace(f"SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL",
                                        f"SELECT *, count(*) AS n FROM {table} GROUP BY ALL")


REPEATED_SOURCE_KEYS_SQL = "\nUNION ALL\n".join(_dup_rows_sql(t, k) for t, k in SOURCE_KEYS.items())


def _violations_sql() -> str:
    parts = []
    for t, key in SOURCE_KEYS.items():
        parts.append(f"SELECT 'duplicate_key' AS check_name, '{t}' AS table_name, '{key}' AS column_name, "
                     f"CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS violations FROM {t}")
        for c in raw_columns(t):
            if c not in NULLABLE:
                parts.append(f"SELECT 'not_null', '{t}', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
                             f"FROM {t}")
    for child, column, parent in REFERENCES:
        pk = SOURCE_KEYS[parent]
        parts.append(f"SELECT 'orphan', '{child}', '{column}', CAST(count(*) AS BIGINT) FROM {child} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN "
                     f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


DECLARED_KEY_VIOLATIONS_SQL = _violations_sql()


# An order line landing this many days or more after its order date is late.
LATE_DAYS = 30


def late_order_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month: raw order lines, lines that landed 30 or more days late, and the largest lag.

    Late lines are why refreshes must reopen old months; this sizes that window.
    """
    return q.landing_lag(RawTables(spark, raw_dir).sales_orders, "order_date", "loaded_at", LATE_DAYS)


LATE_ORDER_LANDINGS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month,
  count(*) AS order_lines, count(*) FILTER (WHERE lag >= {LATE_DAYS}) AS late_lines,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) AS d,
        date_diff('day', CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE),
                  CAST(timezone('UTC', loaded_at) AS DATE)) AS lag
      FROM sales_orders)
WHERE d IS NOT NULL GROUP BY 1, 2"""
