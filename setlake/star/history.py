"""Catalog change history, which an SCD Type 1 refresh of Sets overwrites.

Every window here runs over one row per set and drop, so partition size is bounded by the number of days.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from setlake.operators.joins import as_of_join
from setlake.operators.materialize import materialize
from setlake.operators.ranking import latest_per_key
from setlake.sources.table import Table
from setlake.star.pages import find_first_listings, explode_results

TRACKED_COLUMNS = ["name", "year", "theme_id", "num_parts", "img_url"]


def detect_catalog_changes(set_drops: DataFrame) -> DataFrame:
    """Return the sets added, removed or changed in each drop compared with the previous drop."""
    old = col("previous_values")
    new = col("values")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in TRACKED_COLUMNS)
    )
    is_added = old.isNull() & col("previous_drop").isNotNull()
    upsert_event = struct(
        "drop_date",
        when(is_added, "added").when(old != new, "changed").alias("change"),
        when(old != new, changed_columns).alias("changed_columns"),
    )
    removal_event = struct(
        col("next_drop").alias("drop_date"),
        when(
            col("next_values").isNull() & col("next_drop").isNotNull(), "removed"
        ).alias("change"),
        lit(None).cast("string").alias("changed_columns"),
    )
    events = _build_timeline(set_drops).select(
        "set_num", inline(array(upsert_event, removal_event))
    )
    return events.filter(col("change").isNotNull()).select(
        "drop_date", "set_num", "change", "changed_columns"
    )


def catalog_versions(set_drops: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per run of consecutive drops in which a set is unchanged.

    ``valid_to`` is exclusive, and null if the run includes the latest drop.
    """
    is_run_start = ~col("values").eqNullSafe(col("previous_values"))
    is_run_end = ~col("values").eqNullSafe(col("next_values"))
    boundaries = (
        _build_timeline(set_drops)
        .withColumns({"starts": is_run_start, "ends": is_run_end})
        .filter("starts OR ends")
    )
    valid_to = when(col("ends"), col("next_drop")).otherwise(
        lead("next_drop").over(_set_window())
    )
    return _runs_to_versions(
        boundaries.withColumns(
            {"valid_from": col("drop_date"), "valid_to": valid_to}
        ).filter("starts")
    )


def extend_versions(versions: DataFrame, drop: DataFrame, day: date) -> DataFrame:
    """Incrementally apply the drop for ``day`` to ``catalog_versions`` output, without rereading earlier drops.

    ``day`` must not precede the last drop that ``versions`` covers. Reapplying that drop is idempotent.
    """
    current = versions.filter("is_current").select(
        "set_num", "valid_from", struct(*TRACKED_COLUMNS).alias("old")
    )
    old = col("old")
    new = col("values")
    null_date = lit(None).cast("date")
    is_changed = ~old.eqNullSafe(new)

    def build_version(valid_from: Column, valid_to: Column, values: Column) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            values.alias("values"),
        )

    existing_version = build_version(col("valid_from"), when(is_changed, lit(day)), old)
    new_version = build_version(lit(day), null_date, when(is_changed, new))
    joined = current.join(_deduplicate_catalog(drop), "set_num", "full")
    updated_runs = joined.select(
        "set_num", inline(array(existing_version, new_version))
    ).filter(col("values").isNotNull())
    return versions.filter(~col("is_current")).unionByName(
        _runs_to_versions(updated_runs)
    )


def store_versions(table: Table, set_drops: DataFrame) -> None:
    """Write the SCD Type 2 history of ``set_drops`` to ``table``.

    A content digest of each drop identifies the input the table was built from. If the only change is one
    newer drop, the history is updated incrementally. Any other change, such as a corrected or out-of-order
    drop, triggers a full rebuild.
    """
    row_json = to_json(struct("row_id", "set_num", *TRACKED_COLUMNS))
    digests = sorted(
        set_drops.groupBy("drop_date")
        .agg(F.sum(xxhash64(row_json).cast("decimal(38,0)")))
        .collect()
    )
    existing_segments = table.segments()
    if existing_segments == [_history_segment_name(digests)]:
        return
    if existing_segments == [_history_segment_name(digests[:-1])]:
        latest_date = digests[-1].drop_date
        versions = extend_versions(
            table.read(), set_drops.filter(col("drop_date") == latest_date), latest_date
        )
    else:
        versions = catalog_versions(set_drops)
    table.replace(versions, _history_segment_name(digests))


def sets_as_first_listed(pages: DataFrame, set_drops: DataFrame) -> DataFrame:
    """Join each owner's sets to their catalog attributes as of the date the owner first listed them."""
    attribute_columns = ["name", "theme_id", "num_parts"]
    versions = set_drops.select(
        "set_num", col("drop_date").alias("catalog_date"), "row_id", *attribute_columns
    )
    listings = materialize(find_first_listings(pages))
    joined = as_of_join(
        listings, versions, "set_num", "first_seen", "catalog_date", "row_id"
    )
    return joined.select(
        "user_id", "set_num", "first_seen", "catalog_date", *attribute_columns
    )


def find_late_arriving_sets(pages: DataFrame, set_drops: DataFrame) -> DataFrame:
    """Return owned sets that arrived in the catalog late or are still missing, each with a placeholder name."""
    elements = explode_results(
        pages, "user_id", "drop_date", set_num="set.set_num", name="set.name"
    )
    owned_sets = (
        elements.filter(col("set_num").isNotNull())
        .groupBy("set_num")
        .agg(
            F.min("drop_date").alias("first_owned"),
            count_distinct("user_id").alias("n_owners"),
            F.min("name").alias("placeholder_name"),
        )
    )
    catalog_sets = set_drops.groupBy("set_num").agg(
        F.min("drop_date").alias("first_listed")
    )
    status = when(col("first_listed").isNull(), "unknown").otherwise("late")
    return (
        owned_sets.join(catalog_sets, "set_num", "left")
        .filter("first_listed IS NULL OR first_listed > first_owned")
        .select(
            "set_num",
            status.alias("status"),
            "first_owned",
            "first_listed",
            "n_owners",
            "placeholder_name",
        )
    )


def _set_window() -> WindowSpec:
    return Window.partitionBy("set_num").orderBy("drop_date")


def _history_segment_name(drop_digests: list[Row]) -> str:
    """Derive the history segment name from the content digests of the drops it covers."""
    return f"drops-{hashlib.sha256(repr(list(map(tuple, drop_digests))).encode()).hexdigest()[:32]}"


def _runs_to_versions(runs: DataFrame) -> DataFrame:
    return runs.select(
        "set_num",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "values.*",
    )


def _deduplicate_catalog(set_drops: DataFrame) -> DataFrame:
    """Keep the last ingested row per set and drop, with its tracked columns in a ``values`` struct."""
    deduplicated = latest_per_key(
        set_drops.filter(col("set_num").isNotNull()),
        ["set_num", "drop_date"],
        ["row_id"],
    )
    return deduplicated.select(
        "set_num", "drop_date", struct(*TRACKED_COLUMNS).alias("values")
    )


def _build_timeline(set_drops: DataFrame) -> DataFrame:
    """Return each set's ``values`` per drop, along with its values in the previous and next drops (null if absent)."""
    adjacent_values = {
        f"{direction}_values": when(
            offset_fn("drop_date").over(_set_window()) == col(f"{direction}_drop"),
            offset_fn("values").over(_set_window()),
        )
        for direction, offset_fn in (("previous", lag), ("next", lead))
    }
    # Safe to broadcast: the lookup has one row per day, regardless of catalog size.
    return (
        _deduplicate_catalog(set_drops)
        .join(broadcast(_adjacent_drop_dates(set_drops)), "drop_date")
        .withColumns(adjacent_values)
    )


def _adjacent_drop_dates(drops: DataFrame) -> DataFrame:
    """Return each distinct drop date with its ``previous_drop`` and ``next_drop`` dates."""
    days = (
        drops.select("drop_date")
        .distinct()
        .agg(sort_array(collect_list("drop_date")).alias("days"))
    )
    return days.select("days", posexplode("days").alias("index", "drop_date")).select(
        "drop_date",
        get("days", col("index") - 1).alias("previous_drop"),
        get("days", col("index") + 1).alias("next_drop"),
    )
