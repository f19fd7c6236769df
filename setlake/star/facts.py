"""All write operations on the OwnedSets fact table. Each change is a single atomic write."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from setlake.errors import InvalidInputError
from setlake.functions.values import PRICE_TYPE, all_not_null
from setlake.operators.joins import anti_join_unique, skew_join, anti_join
from setlake.operators.materialize import materialized
from setlake.operators.ranking import latest_per_key
from setlake.sources.merging import merge_into
from setlake.sources.table import Table
from setlake.star.pages import compute_holdings

# Columns that follow ``set_num`` in the fact schema.
DETAIL_COLUMNS = f"Profile_ID bigint, Date date, Price {PRICE_TYPE}"
COLUMNS = f"set_num string, {DETAIL_COLUMNS}"

OWNER_SET_KEYS = ["Profile_ID", "set_num"]

# The feed has no prices, so new rows use this value until the owner enters the actual price.
PLACEHOLDER_PRICE = 0


def fact_columns(
    owner_id: Column | int | None,
    day: Column | date,
    price: Column | int = PLACEHOLDER_PRICE,
) -> list[Column]:
    """Return the column expressions that project rows with a ``set_num`` onto the fact schema."""
    return [
        col("set_num"),
        lit(owner_id).cast("bigint").alias("Profile_ID"),
        lit(day).cast("date").alias("Date"),
        lit(price).cast(PRICE_TYPE).alias("Price"),
    ]


def from_archived(owned_facts: DataFrame) -> DataFrame:
    """Convert the archive's ``owned_facts`` to the fact schema."""
    return owned_facts.select(
        fact_columns(col("profile_id"), col("owned_date"), col("price"))
    )


def to_archived(fact: DataFrame) -> DataFrame:
    """Rename the fact columns to the archive's names, which reports and models expect."""
    return fact.withColumnsRenamed(
        {"Profile_ID": "profile_id", "Date": "owned_date", "Price": "price"}
    )


def insert_new_sets(
    fact: Table,
    listings: DataFrame,
    day: Column | date,
    segment: str,
    owner_id: int | None = None,
) -> None:
    """Run an insert-only merge on ``set_num``, appending the ``listings`` rows with no match in the fact table.

    As in SQL ``MERGE``, source duplicates are all inserted and null keys never match. Only the fact table's key
    column is read, and no existing row is rewritten. A retry overwrites the earlier attempt's ``segment``.
    """
    fact.recover()
    unmatched = anti_join(listings, fact.read_without([segment]), ["set_num"])
    fact.put_segment(unmatched.select(fact_columns(owner_id, day)), segment)


def select_first_arrivals(
    listings: DataFrame,
    date_column: str,
    scope: Sequence[str] = (),
    one_per_day: bool = False,
) -> DataFrame:
    """Select, in a single pass, the rows that merging ``listings`` day by day would insert.

    Keeps the rows from each set number's earliest date within ``scope``, plus all rows with a null set number.
    ``listings`` is read twice unless ``one_per_day`` guarantees at most one row per set number and day, which
    keeps partitions small enough for a window function.
    """
    keys = [*scope, "set_num"]
    if one_per_day:
        with_first_day = listings.withColumn(
            "_first_day",
            when(
                all_not_null(*keys), F.min(date_column).over(Window.partitionBy(*keys))
            ),
        )
    else:
        first_days = listings.groupBy(*keys).agg(F.min(date_column).alias("_first_day"))
        with_first_day = skew_join(listings, first_days, keys, "left")
    return with_first_day.filter(
        col("_first_day").isNull() | (col(date_column) == col("_first_day"))
    ).drop("_first_day")


def insert_new_pairs(fact: Table, pairs: DataFrame, day: date, segment: str) -> None:
    """Deduplicate non-null (``user_id``, ``set_num``) pairs and append those missing from the fact table."""
    candidates = (
        pairs.select("user_id", "set_num")
        .distinct()
        .select(fact_columns(col("user_id"), day))
    )
    fact.recover()
    with materialized(candidates) as source:
        # Materializing gives Spark the batch size, so for a small batch the fact table is scanned without a shuffle.
        existing = skew_join(
            fact.read_without([segment]), source, OWNER_SET_KEYS, "left_semi"
        )
        fact.put_segment(anti_join_unique(source, existing, OWNER_SET_KEYS), segment)


def get_sole_owner(profile: DataFrame) -> int | None:
    """Return the only ``user_id`` in Profile. Like a scalar subquery, return None if empty and raise on multiple rows."""
    rows = profile.select("user_id").take(2)
    if len(rows) > 1:
        raise InvalidInputError(
            "Profile has several rows, so the facts cannot be credited to one owner"
        )
    return rows[0].user_id if rows else None


def assign_owner(fact: Table, owner_id: int | None) -> None:
    """Set ``Profile_ID`` on every row. The table is rewritten only if a row differs, and segments are preserved."""
    existing = fact.read()
    profile_id = lit(owner_id).cast("bigint")
    if not existing.filter(~col("Profile_ID").eqNullSafe(profile_id)).isEmpty():
        fact.replace(
            fact.read_with_places().drop("file").withColumn("Profile_ID", profile_id),
            segment=None,
        )


def apply_price_entries(fact: Table, entries: DataFrame, quarantine: Table) -> None:
    """Upsert the latest valid price entry per owner and set, and quarantine invalid entries with a reason."""
    reason = (
        when(col("user_id").isNull(), "no owner")
        .when(col("set_num").isNull(), "no set number")
        .when(col("price") < 0, "negative price")
    )
    checked = entries.withColumn("reason", reason)
    quarantine.replace(checked.filter(col("reason").isNotNull()))

    valid = checked.filter(col("reason").isNull())
    latest_entries = latest_per_key(
        valid, ["user_id", "set_num"], ["entered_at", "entry_id"]
    )
    changes = latest_entries.select(
        fact_columns(col("user_id"), col("purchase_date"), col("price"))
    )
    update_exprs = {
        name: coalesce(f"source.{name}", name) for name in ("Date", "Price")
    }
    merge_into(
        fact,
        changes,
        OWNER_SET_KEYS,
        f"entries-{uuid.uuid4().hex}",
        update=update_exprs,
    )


def sync_with_lists(fact: Table, pages: DataFrame) -> None:
    """Insert the sets that owners currently list and delete those they have removed from their lists.

    Only complete pulls are used, so a missing page is not mistaken for a disposal.
    """
    pairs = compute_holdings(pages).select(
        *fact_columns(col("user_id"), col("first_seen")), "is_held"
    )
    segment = f"lists-{uuid.uuid4().hex}"
    merge_into(
        fact,
        pairs,
        OWNER_SET_KEYS,
        segment,
        delete=~col("source.is_held"),
        insert=col("is_held"),
    )
