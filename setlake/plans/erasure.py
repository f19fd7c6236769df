"""Erase accounts from every stored table that contains personal data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from setlake.errors import IncompleteErasureError
from setlake.functions.values import total
from setlake.operators.joins import skew_join
from setlake.operators.merge import union_by_name
from setlake.plans.journal import Run, RunOptions
from setlake.sources.lake import Lake
from setlake.sources.table import Table

ERASURE = "erasure"


class PersonalTable(NamedTuple):
    table: Table
    account_column: str


def find_closed_accounts(profile_drops: DataFrame, n_drops: int = 3) -> DataFrame:
    """Return the ``user_id`` of each account that appears in an earlier drop but not in the last ``n_drops``."""
    recent_dates = (
        profile_drops.select("drop_date")
        .distinct()
        .orderBy(desc("drop_date"))
        .limit(n_drops)
    )
    accounts = (
        profile_drops.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.max("drop_date").alias("last_seen"))
    )
    return accounts.filter(
        col("last_seen") < recent_dates.select(F.min("drop_date")).scalar()
    ).select("user_id")


def erase_accounts(
    lake: Lake,
    accounts: DataFrame,
    tables: Mapping[str, PersonalTable],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Delete all rows of ``accounts`` (``user_id``) from unpartitioned tables and return an audit report.

    The report has the row counts ``n_before`` and ``n_after`` by ``table_name`` and ``user_id``. Rerunning
    resumes an interrupted erasure. Tables with no matching rows are not rewritten.

    Earlier table versions also contain the erased rows. Versions written by this application are deleted. The
    library never deletes another run's folders, so if any remain the job fails and lists them: expire them
    and rerun.
    """
    run = Run.unfinished_or_next(lake, ERASURE, options)
    counts_before = lake.audit("RowsBeforeErasure")
    erased = lake.audit("ErasedAccounts")
    run.start()
    # Write the account IDs first, since they may be derived from a table that is about to change.
    user_ids = accounts.select("user_id").dropna()
    if erased.segments() == [run.name]:
        user_ids = user_ids.union(erased.read())
    erased.replace(user_ids.distinct(), run.name)
    run.step(
        "count rows",
        lambda: counts_before.replace(_count_account_rows(tables, "n_before")),
    )
    for name, personal in tables.items():
        run.step(
            f"erase/{name}/{erased.revision()}",
            partial(_erase_from_table, personal, erased.read()),
        )
    if stale_folders := [
        str(folder)
        for personal in tables.values()
        for folder in personal.table.leftovers()
    ]:
        raise IncompleteErasureError(
            f"erased rows may remain in these folders of earlier runs: {', '.join(stale_folders)}"
        )
    run.finish()
    counts = union_by_name(
        [counts_before.read(), _count_account_rows(tables, "n_after")]
    )
    return counts.groupBy("table_name", "user_id").agg(
        *(total(name).alias(name) for name in ("n_before", "n_after"))
    )


def _erase_from_table(personal: PersonalTable, accounts: DataFrame) -> None:
    table, column = personal
    df = table.read_with_places().drop("file")
    accounts = accounts.toDF(column)
    if not skew_join(df.select(column), accounts, [column], "left_semi").isEmpty():
        table.replace(skew_join(df, accounts, [column], "left_anti"), segment=None)
    table.remove_own_leftovers()


def _count_account_rows(
    tables: Mapping[str, PersonalTable], count_col: str
) -> DataFrame:
    return union_by_name(
        table.read()
        .groupBy(lit(name).alias("table_name"), col(column).alias("user_id"))
        .agg(count("*").alias(count_col))
        for name, (table, column) in tables.items()
    )
