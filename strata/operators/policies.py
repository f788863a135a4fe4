"""Row, column and masking policies applied as ordinary DataFrame operations.

A principal (a user name and a set of roles) is given by the caller; the policy
decides which rows, which values and which columns it sees. Role tests are
decided when the plan is built, so they reach Catalyst as constants.

These policies bind the queries built through them. They do not protect the
underlying files: anyone who can read storage directly bypasses them, so
protected outputs should be published per persona (``publish_persona_views`` or
per-persona tables) behind storage permissions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import mask_prefix
from strata.operators.joins import broadcast_if_small

# Country text a restricted reader may see; the comparison is exact.
US_COUNTRY = "United States"
# Roles exempt from the country row filter.
ROW_EXEMPT_ROLES = frozenset({"SalesManagers", "db_owner"})
# Roles that read customer names unmasked.
UNMASK_ROLES = frozenset({"SalesManagers", "db_owner"})
# Columns each role is denied; a denial beats any grant.
DENIED_COLUMNS = {"Analysts": ("sensitivity_tier",)}
# Columns shown partially masked to readers without unmask rights.
MASKED_COLUMNS = ("customer_name",)
# Owner-map rows this many or fewer are broadcast to the profile scan.
OWNER_MAP_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class Principal:
    name: str
    roles: frozenset[str] = field(default_factory=frozenset)

    @staticmethod
    def of(name: str, *roles: str) -> "Principal":
        return Principal(name, frozenset(roles))


@dataclass(frozen=True)
class Policy:
    """Row predicate, exemptions, masks and denials for one protected table."""

    row_exempt_roles: frozenset[str] = ROW_EXEMPT_ROLES
    unmask_roles: frozenset[str] = UNMASK_ROLES
    denied_columns: dict = field(default_factory=lambda: dict(DENIED_COLUMNS))
    masked_columns: tuple[str, ...] = MASKED_COLUMNS
    row_filter_enabled: bool = True
    country: str = US_COUNTRY

    def row_predicate(self) -> Column:
        return F.col("country") == F.lit(self.country)

    def sees_all_rows(self, p: Principal) -> bool:
        return not self.row_filter_enabled or bool(p.roles & self.row_exempt_roles)

    def unmasked(self, p: Principal) -> bool:
        return bool(p.roles & self.unmask_roles)

    def denied(self, p: Principal) -> tuple[str, ...]:
        cols: list[str] = []
        for role in sorted(p.roles):
            cols.extend(c for c in self.denied_columns.get(role, ()) if c not in cols)
        return tuple(cols)


DEFAULT_POLICY = Policy()


class DeniedColumnError(PermissionError):
    """A query named a column its reader is denied."""


def row_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Static row policy: keep rows matching ``predicate`` (NULL counts as no match)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def role_row_filter(df: DataFrame, principal: Principal, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exempt roles see every row; everyone else sees rows matching the predicate."""
    return df if policy.sees_all_rows(principal) else row_filter(df, policy.row_predicate())


def normalized_owner_map(owner_map: DataFrame) -> DataFrame:
    """Distinct (user_principal_name in lower case, account_owner) pairs."""
    return owner_map.select(
        F.lower("user_principal_name").alias("user_principal_name"), "account_owner"
    ).distinct()


def owner_row_filter(df: DataFrame, owner_map: DataFrame, user: str) -> DataFrame:
    """Rows whose account_owner is mapped to ``user`` (sign-in names compare without case)."""
    owners = normalized_owner_map(owner_map).filter(F.col("user_principal_name") == F.lit(user.lower()))
    return df.join(broadcast_if_small(owners.select("account_owner"), OWNER_MAP_MAX_ROWS), "account_owner",
                   "left_semi")


def owner_visibility(df: DataFrame, owner_map: DataFrame) -> DataFrame:
    """Every (user, row) pair the owner policy allows, for all users at once.

    Repeated mapping rows are removed first, so no row is repeated for a user.
    Owners mapped to nobody contribute no pairs.
    """
    pairs = broadcast_if_small(normalized_owner_map(owner_map), OWNER_MAP_MAX_ROWS)
    return df.join(pairs, "account_owner", "inner")


def mask_columns(df: DataFrame, columns: Iterable[str] = MASKED_COLUMNS) -> DataFrame:
    return df.withColumns({c: mask_prefix(c) for c in columns})


def secured(df: DataFrame, name: str = "secured") -> DataFrame:
    """A plan boundary: columns projected away before it cannot be named after it.

    A bare ``select``/``drop`` still lets a later filter or sort resolve the dropped
    column from the child plan; an alias closes that path.
    """
    return df.alias(name)


def deny_columns(df: DataFrame, denied: Sequence[str]) -> DataFrame:
    """Remove denied columns so that any later reference to them fails."""
    keep = [c for c in df.columns if c not in set(denied)]
    return secured(df.select(*keep))


def view_as(df: DataFrame, principal: Principal, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All policies for one reader, in order: rows, then masks, then columns."""
    rows = role_row_filter(df, principal, policy)
    if not policy.unmasked(principal):
        rows = mask_columns(rows, [c for c in policy.masked_columns if c in rows.columns])
    return deny_columns(rows, policy.denied(principal))


def require_columns(df: DataFrame, columns: Sequence[str], principal: Principal) -> None:
    """Fail when a report needs a column the reader's view does not have."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise DeniedColumnError(f"principal '{principal.name}' may not read columns {missing}")


def publish_persona_views(
    spark: SparkSession, df: DataFrame, personas: Sequence[Principal], prefix: str,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, str]:
    """Register one protected temporary view per persona; returns persona → view name."""
    names = {}
    for p in personas:
        view = f"{prefix}_{p.name}"
        view_as(df, p, policy).createOrReplaceTempView(view)
        names[p.name] = view
    return names


def visibility_by_principal(
    df: DataFrame, principals: Sequence[Principal], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each row once per principal allowed to see it, in a single pass over ``df``.

    The principals' decisions are literals exploded next to each row, so the table
    is scanned once however many principals are listed. Adds ``principal``,
    ``_masked`` and ``_denied`` (the denied column names) to the visible rows.
    """
    decisions = F.array(*[
        F.struct(
            F.lit(p.name).alias("principal"),
            F.lit(policy.sees_all_rows(p)).alias("all_rows"),
            F.lit(not policy.unmasked(p)).alias("masked"),
            F.array(*[F.lit(c) for c in policy.denied(p)]).cast("array<string>").alias("denied"),
        )
        for p in principals
    ])
    per = df.withColumn("_p", F.explode(decisions))
    visible = per.filter(F.col("_p.all_rows") | F.coalesce(policy.row_predicate(), F.lit(False)))
    return visible.select(
        "*",
        F.col("_p.principal").alias("principal"),
        F.col("_p.masked").alias("_masked"),
        F.col("_p.denied").alias("_denied"),
    ).drop("_p")
