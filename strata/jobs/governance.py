"""Governed views of the customer profiles: row, owner, mask and column policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import mask_prefix
from strata.jobs.duckdb_sql import mask_sql, with_gold
from strata.jobs.layers import Layers
from strata.operators import policies as pol
from strata.plans import reports

# Principals of the role policy check.
ROLE_PRINCIPALS = [
    pol.Principal.of("manager", "SalesManagers"),
    pol.Principal.of("admin", "db_owner"),
    pol.Principal.of("analyst", "Analysts"),
    pol.Principal.of("guest"),
]
# Personas that get a published view each; "mixed" holds a grant and a denial.
PERSONAS = ROLE_PRINCIPALS + [pol.Principal.of("mixed", "SalesManagers", "Analysts")]
ANALYST = pol.Principal.of("analyst", "Analysts")
# Prefix of the per-persona view names.
PERSONA_VIEW_PREFIX = "customer_360"


def us_only_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Static row policy: profiles with country exactly United States."""
    c360 = Layers(spark, raw_dir).customer_360
    return pol.row_filter(c360, pol.DEFAULT_POLICY.row_predicate())


def role_visible_customers(spark: SparkSession, raw_dir: str, enabled: bool = True) -> DataFrame:
    """(principal, customer_id) pairs each role principal may see."""
    c360 = Layers(spark, raw_dir).customer_360.select("customer_id", "country")
    policy = pol.Policy(row_filter_enabled=enabled)
    return pol.visibility_by_principal(c360, ROLE_PRINCIPALS, policy).select("principal", "customer_id")


def owner_visible_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(user_principal_name, customer_id) pairs the owner policy allows."""
    lay = Layers(spark, raw_dir)
    pairs = pol.owner_visibility(lay.customer_360.select("customer_id", "account_owner"), lay.raw.owner_map)
    return pairs.select("user_principal_name", "customer_id")


def analyst_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profiles without the column analysts are denied; naming it fails."""
    c360 = Layers(spark, raw_dir).customer_360
    return pol.deny_columns(c360, pol.DEFAULT_POLICY.denied(ANALYST))


def masked_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer names as readers without unmask rights see them."""
    c360 = Layers(spark, raw_dir).customer_360
    return c360.select("customer_id", mask_prefix("customer_name").alias("customer_name"))


def persona_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish one protected view per persona and return what each persona sees.

    The views are registered as ``customer_360_<persona>``; the returned rows are
    computed in one pass over the profiles for all personas.
    """
    c360 = Layers(spark, raw_dir).customer_360
    pol.publish_persona_views(spark, c360, PERSONAS, PERSONA_VIEW_PREFIX)
    seen = pol.visibility_by_principal(
        c360.select("customer_id", "customer_name", "sensitivity_tier", "country"), PERSONAS
    )
    denied = F.array_contains(F.col("_denied"), "sensitivity_tier")
    return seen.select(
        F.col("principal").alias("persona"),
        "customer_id",
        F.when(F.col("_masked"), mask_prefix("customer_name")).otherwise(F.col("customer_name")).alias(
            "customer_name"),
        F.when(denied, F.lit(None).cast("string")).otherwise(F.col("sensitivity_tier")).alias("sensitivity_tier"),
        denied.alias("tier_denied"),
    )


def owner_scoped_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer detail table as each signed-in user sees it under the owner policy."""
    lay = Layers(spark, raw_dir)
    visible = pol.owner_visibility(lay.customer_360, lay.raw.owner_map)
    from strata.functions.columns import exact_mean, exact_sum

    return visible.groupBy("user_principal_name", "customer_name", "segment", "industry", "country").agg(
        exact_sum("lifetime_sales").alias("lifetime_sales"),
        F.sum("support_ticket_count").cast("bigint").alias("support_tickets"),
        exact_mean("average_satisfaction_score").alias("average_satisfaction"),
    )


def analyst_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer detail table through the analyst's view: US rows, masked names."""
    view = pol.view_as(Layers(spark, raw_dir).customer_360, ANALYST)
    return reports.customer_table(view)


def support_detail_for(c360: DataFrame, principal: pol.Principal) -> DataFrame:
    """The support table through a reader's view; fails if the reader is denied a column it shows."""
    view = pol.view_as(c360, principal)
    pol.require_columns(view, ["customer_name", "support_ticket_count", "critical_ticket_count",
                               "sensitivity_tier"], principal)
    return reports.support_detail(view)


_US = "country = 'United States'"
US_ONLY_PROFILES_SQL = with_gold(f"SELECT * FROM g_customer_360 WHERE {_US}")
ROLE_VISIBLE_CUSTOMERS_SQL = with_gold(f"""
SELECT 'manager' AS principal, customer_id FROM g_customer_360
UNION ALL SELECT 'admin', customer_id FROM g_customer_360
UNION ALL SELECT 'analyst', customer_id FROM g_customer_360 WHERE {_US}
UNION ALL SELECT 'guest', customer_id FROM g_customer_360 WHERE {_US}""")
OWNER_VISIBLE_CUSTOMERS_SQL = with_gold("""
SELECT DISTINCT lower(o.user_principal_name) AS user_principal_name, c.customer_id
FROM g_customer_360 c JOIN owner_map o ON c.account_owner = o.account_owner""")
ANALYST_PROFILES_SQL = with_gold("SELECT * EXCLUDE (sensitivity_tier) FROM g_customer_360")
MASKED_NAMES_SQL = with_gold(f"SELECT customer_id, {mask_sql('customer_name')} AS customer_name FROM g_customer_360")
PERSONA_PROFILES_SQL = with_gold(f"""
SELECT 'manager' AS persona, customer_id, customer_name, sensitivity_tier, false AS tier_denied FROM g_customer_360
UNION ALL SELECT 'admin', customer_id, customer_name, sensitivity_tier, false FROM g_customer_360
UNION ALL SELECT 'analyst', customer_id, {mask_sql('customer_name')}, NULL, true FROM g_customer_360 WHERE {_US}
UNION ALL SELECT 'guest', customer_id, {mask_sql('customer_name')}, sensitivity_tier, false FROM g_customer_360
  WHERE {_US}
UNION ALL SELECT 'mixed', customer_id, customer_name, NULL, true FROM g_customer_360""")
OWNER_SCOPED_TABLE_SQL = with_gold("""
SELECT u.user_principal_name, c.customer_name, c.segment, c.industry, c.country,
  sum(c.lifetime_sales) AS lifetime_sales, CAST(sum(c.support_ticket_count) AS BIGINT) AS support_tickets,
  avg(c.average_satisfaction_score) AS average_satisfaction
FROM g_customer_360 c JOIN (SELECT DISTINCT lower(user_principal_name) AS user_principal_name, account_owner
  FROM owner_map) u ON c.account_owner = u.account_owner
GROUP BY u.user_principal_name, c.customer_name, c.segment, c.industry, c.country""")
ANALYST_TABLE_SQL = with_gold(f"""
SELECT {mask_sql('customer_name')} AS customer_name, segment, industry, country,
  sum(lifetime_sales) AS lifetime_sales, CAST(sum(support_ticket_count) AS BIGINT) AS support_tickets,
  avg(average_satisfaction_score) AS average_satisfaction
FROM g_customer_360 WHERE {_US} GROUP BY 1, 2, 3, 4""")
