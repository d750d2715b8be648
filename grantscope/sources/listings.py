"""Role and user listings: exported pages flattened to one row per principal.

A listing is a sequence of pages, each an array of principals. The audit needs every
principal once, keyed by ``(account_id, entity_arn)``, together with its position in the
account's listing (``list_pos``), which orders ties in the rankings.

``list_pos`` is computed without a window over a whole account: the position inside a
page comes from a window over that page only, and each page's offset from a running sum
over per-page counts, which is a table a hundred times smaller than the listing. A single
very large account therefore never lands in one sorting task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.schemas import ROLE_PAGES, USER_PAGES

PRINCIPAL_COLUMNS = [
    "account_id", "entity_arn", "entity_type", "entity_name", "path", "list_pos", "account_name",
]


def _elements(pages: DataFrame, array_col: str, name_field: str, entity_type: str) -> DataFrame:
    """One row per listed element with its page and array position."""
    exploded = pages.select("account_id", "page_no", F.posexplode(array_col).alias("elem_pos", "e"))
    return exploded.select(
        "account_id",
        F.lit(entity_type).alias("entity_type"),
        "page_no",
        "elem_pos",
        F.col("e.Arn").alias("entity_arn"),
        F.struct(
            F.col(f"e.{name_field}").alias("entity_name"),
            F.col("e.Path").alias("path"),
            F.col("e.CreateDate").alias("created_at"),
        ).alias("e"),
    )


LISTING_KEY = ["account_id", "entity_type"]


def _first_appearances(elements: DataFrame) -> DataFrame:
    """One row per distinct (account_id, type, ARN), at its first (page_no, position) in the listing."""
    first = elements.groupBy(*LISTING_KEY, "entity_arn").agg(
        F.min(F.struct("page_no", "elem_pos", "e")).alias("first")
    )
    return first.select(*LISTING_KEY, "entity_arn", "first.page_no", "first.elem_pos", "first.e")


def _with_listing_position(first: DataFrame) -> DataFrame:
    in_page = first.withColumn(
        "pos_in_page",
        F.row_number().over(Window.partitionBy(*LISTING_KEY, "page_no").orderBy("elem_pos")) - 1,
    )
    page_sizes = first.groupBy(*LISTING_KEY, "page_no").agg(F.count(F.lit(1)).alias("n"))
    offsets = page_sizes.select(
        *LISTING_KEY,
        "page_no",
        (F.sum("n").over(Window.partitionBy(*LISTING_KEY).orderBy("page_no")) - F.col("n")).alias("page_offset"),
    )
    return in_page.join(offsets, [*LISTING_KEY, "page_no"]).withColumn(
        "list_pos", (F.col("page_offset") + F.col("pos_in_page")).cast("bigint")
    )


def scan_principals(role_pages: DataFrame, user_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roles and users of every account, once each, with listing position and account name.

    Both listings go through one aggregation and one set of windows. Carries
    ``created_at`` (the principal's creation time) beyond the principal columns.
    """
    elements = _elements(role_pages, "Roles", "RoleName", "Role").unionByName(
        _elements(user_pages, "Users", "UserName", "User")
    )
    positioned = _with_listing_position(_first_appearances(elements))
    names = accounts.select("account_id", "account_name").dropDuplicates(["account_id"])
    return positioned.join(names, "account_id", "left").select(
        "account_id",
        "entity_arn",
        "entity_type",
        F.col("e.entity_name").alias("entity_name"),
        F.col("e.path").alias("path"),
        "list_pos",
        "account_name",
        F.col("e.created_at").alias("created_at"),
    )


def scan_roles(role_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roles of every account, once each, with their listing position and account name."""
    empty_users = role_pages.sparkSession.createDataFrame([], USER_PAGES)
    return scan_principals(role_pages, empty_users, accounts)


def scan_users(user_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users of every account, once each, like :func:`scan_roles`."""
    empty_roles = user_pages.sparkSession.createDataFrame([], ROLE_PAGES)
    return scan_principals(empty_roles, user_pages, accounts)


def union_principals(roles: DataFrame, users: DataFrame) -> DataFrame:
    """Roles then users; a role and a user never share an ARN, so nothing is deduplicated."""
    return roles.unionByName(users)
