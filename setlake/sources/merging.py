"""Copy-on-write ``MERGE`` whose write cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from setlake.operators.joins import anti_join_unique, skew_join
from setlake.operators.materialize import materialized
from setlake.sources.table import Table


def merge_into(
    table: Table,
    source: DataFrame,
    join_keys: Sequence[str],
    segment: str,
    update: Mapping[str, Column] | None = None,
    delete: Column | bool = False,
    insert: Column | bool = True,
) -> None:
    """Atomically update or delete the rows that match ``source`` and insert unmatched source rows into ``segment``.

    ``source`` must have one row per key and include all the table's columns; null keys never match. ``update``
    and ``delete`` can reference the target row's columns, its ``segment``, and the matching source row as the
    ``source`` struct. ``insert`` is evaluated against source rows.

    Matches are found in a single table scan. The source is materialized first, so Spark knows its size and avoids
    shuffling the table when the source is small. Only files that contain a changed row are rewritten. An
    insert-only merge appends, and a no-op merge writes nothing.
    """
    table.recover()
    columns, update = table.read().columns, update or {}
    is_matched = col("source").isNotNull()
    is_deleted = (is_matched & lit(delete)).eqNullSafe(True)
    is_changed = reduce(
        or_,
        (~value.eqNullSafe(col(name)) for name, value in update.items()),
        is_deleted,
    )
    with materialized(source) as source:
        keyed_source_df = source.select(*join_keys, struct("*").alias("source"))
        changed_file = when(is_changed, col("file")).alias("file")
        matches_df = skew_join(
            table.read_with_places(), keyed_source_df, join_keys
        ).select(*join_keys, changed_file)
        with materialized(matches_df) as matches_df:
            inserts_df = anti_join_unique(
                source.filter(lit(insert)), matches_df, join_keys
            ).select(*columns)
            if files := [
                row.file
                for row in matches_df.select("file").dropna().distinct().collect()
            ]:
                df = skew_join(
                    table.read_with_places(files), keyed_source_df, join_keys, "left"
                ).filter(~is_deleted)
                assignments = {
                    name: when(is_matched, value).otherwise(col(name))
                    for name, value in update.items()
                }
                rewritten_df = df.withColumns(assignments).select(*columns, "segment")
                table.exchange(
                    files,
                    rewritten_df.union(inserts_df.withColumn("segment", lit(segment))),
                )
            elif not inserts_df.isEmpty():
                table.append(inserts_df, segment)
