"""Mix sources to target weights along a training curriculum, using only DataFrame operations.

Training runs from position 0 to 1. Each source has a *schedule*: a piecewise linear weight function
of position. The integral of a schedule determines the source's share of the word budget, and its
shape determines when those words appear: by position ``t``, a source has supplied a fraction of its
target equal to its normalized integral up to ``t``. A source's documents are put in a seeded random
order that repeats each epoch. Inverting the cumulative schedule at a document's word offset gives its
training position, and a range sort by position interleaves the sources.

Documents are never split, so a source misses its target by at most half a document. A null source is
treated as a separate source and sorts last. Null and empty texts have size 0 and are never sampled.
Duplicate rows and rows with null ids are treated as ordinary documents. Empty input gives an empty
result, and results are deterministic. Neither a source's documents nor the list of sources is ever
collected into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from setlake.llm.frames import materialize_to_scratch, text_or_empty
from setlake.operators.joins import skew_join
from setlake.operators.ranking import deduplicate_by_key

ScheduleRule = Callable[[Column, Column], Column]


def schedule(*knots: tuple[float, float]) -> Column:
    """Build a schedule from (position, weight) knots spanning 0 to 1. Two knots at the same position form a step."""
    positions = [position for position, _ in knots]
    if (
        positions[:1] != [0]
        or positions[-1] != 1
        or positions != sorted(positions)
        or min(w for _, w in knots) < 0
    ):
        raise ValueError(
            "knots must run in order from position 0 to 1, with no negative weight"
        )
    fields = ("start", "first_weight", "end", "last_weight")
    return array(
        *(
            struct(
                *(
                    lit(float(value)).alias(name)
                    for name, value in zip(fields, (*start_knot, *end_knot))
                )
            )
            for start_knot, end_knot in pairwise(knots)
        )
    )


def round_robin_schedules(*schedules: Column) -> ScheduleRule:
    """Assign schedules to sources round-robin, with sources sorted by name in code point order."""
    return lambda source, source_index: array(*schedules)[
        (source_index % len(schedules)).cast("int")
    ]


def schedules_by_source(
    schedules: dict[str, Column], default: Column | None = None
) -> ScheduleRule:
    """Assign schedules by source name. Unlisted sources are excluded from the mix unless ``default`` is given."""
    schedule_map = create_map(
        *(part for name, weights in schedules.items() for part in (lit(name), weights))
    )
    fallback = schedule((0, 0), (1, 0)) if default is None else default
    return lambda source, source_index: coalesce(
        try_element_at(schedule_map, source), fallback
    )


def word_count(text: Column | str) -> Column:
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("bigint")


def plan_mix(
    docs: DataFrame,
    schedule_rule: ScheduleRule,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``source``, ``size``, ``source_size``, ``target`` and ``positions`` per row.

    ``schedule_rule`` receives a source's name and zero-based index. The total word budget is ``budget``
    times the corpus word count. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources by weight. ``positions`` has one entry for each time
    the document is sampled.
    """
    source = col("source").cast("string")
    doc_sizes = materialize_to_scratch(
        docs.select(
            "doc_id",
            _row_hash(docs).alias("row_hash"),
            struct(source.isNull().alias("is_null"), source.alias("name")).alias(
                "source"
            ),
            word_count("text").alias("size"),
        )
    )
    source_targets = materialize_to_scratch(
        _compute_source_targets(doc_sizes, schedule_rule, budget, max_epochs)
    )
    with_sort_key = doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed)))
    doc_offsets = skew_join(
        _with_prefix_sums(
            with_sort_key, ["source"], ["lot", "doc_id", "row_hash"], "size"
        ),
        source_targets,
        ["source"],
    )

    # In each epoch, sample a document if its midpoint offset is below the target. The midpoint also sets its position.
    def get_midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("size_before") + col("size") / 2

    epochs = sequence(lit(0), floor(try_divide("target", "source_size")))
    midpoints = F.filter(
        transform(epochs, get_midpoint), lambda offset: offset < col("target")
    )
    integrals = transform(
        midpoints, lambda offset: offset / col("target") * col("weight")
    )
    positions = transform(
        integrals, lambda integral: _invert_schedule_integral(col("schedule"), integral)
    )
    return doc_offsets.select(
        "doc_id",
        "row_hash",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        when(col("size") > 0, positions).otherwise(array()).alias("positions"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all columns, once per position in ``plan``, range-sorted by position."""
    # If the join key types differed, even in nullability, the join would cast one and shuffle all texts again.
    key_type = plan.select("doc_id", "row_hash").schema.toNullable()

    def build_join_key(row_hash: Column) -> Column:
        return struct("doc_id", row_hash).cast(key_type).alias("key")

    positions = plan.select(
        build_join_key(col("row_hash")), explode("positions").alias("position")
    )
    keyed_docs = docs.select(build_join_key(_row_hash(docs)), struct("*").alias("row"))
    return (
        deduplicate_by_key(keyed_docs, ["key"])
        .join(positions, "key")
        .orderBy("position", "key")
        .select("row.*")
    )


def with_write_order_index(
    docs: DataFrame, index_col: str = "training_row"
) -> DataFrame:
    """Add ``index_col``, a zero-based index of a Parquet table's rows in write order.

    Scans assign files to tasks by size, so a table written in training order is not read back in that order.
    The order is recovered from file names and in-file row indexes, using one offset per file to avoid sorting
    the rows. Rows that are not read directly from Parquet have no stored order and get a null index.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        with_metadata = docs.select(
            struct("*"), metadata.file_path, metadata.row_index
        ).toDF("row", "path", "place")
    except AnalysisException:
        return docs.withColumn(index_col, lit(None).cast("bigint"))
    file_id = xxhash64("path").alias("file")
    offset = F.sum("count").over(Window.orderBy(*_write_order_keys("path"))) - col(
        "count"
    )
    file_offsets = materialize_to_scratch(
        with_metadata.groupBy("path").count().select(file_id, offset.alias("offset"))
    )
    indexed_row = (
        col("row").withField(index_col, col("offset") + col("place")).alias("row")
    )
    return (
        with_metadata.select("row", "place", file_id)
        .join(file_offsets, "file", "left")
        .select(indexed_row)
        .select("row.*")
    )


def _write_order_keys(path_col: str) -> list[Column]:
    """Return sort keys that put part files in write order.

    Spark names files by task number and per-task file number. Both can outgrow their zero padding, so
    sorting by name alone is not reliable.
    """
    numbers = (
        regexp_extract(path_col, r"/part-([0-9]+)-[^/]*[-.]c([0-9]+)\.[^/]*$", group)
        for group in (1, 2)
    )
    return [
        regexp_replace(path_col, "[^/]*$", ""),
        *(number.try_cast("bigint") for number in numbers),
        col(path_col),
    ]


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row. Columns other than ``text`` are serialized to JSON because maps cannot be hashed."""
    columns = [
        col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return xxhash64("text", col("text").isNull(), to_json(struct(*columns)))


def _compute_source_targets(
    doc_sizes: DataFrame, schedule_rule: ScheduleRule, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``schedule``, ``weight`` and ``target``.

    Uses water-filling: repeatedly redistributing the excess converges to a single level of words per
    unit of weight. Sources reach their caps in order of ``limit / weight``. Each source gives a candidate
    level by assuming that only the sources before it are capped. No candidate exceeds the true level and
    one equals it, so the true level is their maximum.
    """
    source_sizes = materialize_to_scratch(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), lit(1).alias("sources")
        )
    )
    source_schedules = materialize_to_scratch(
        _with_prefix_sums(source_sizes, [], ["source"], "sources")
        .select(
            "source",
            "source_size",
            schedule_rule(col("source.name"), col("sources_before")).alias("schedule"),
        )
        .withColumn(
            "weight",
            aggregate(
                "schedule", lit(0.0), lambda acc, segment: acc + _segment_area(segment)
            ),
        )
        .withColumn("limit", col("source_size") * float(max_epochs))
    )
    active_sources = source_schedules.filter(col("weight") > 0).select(
        "source", "limit", "weight"
    )
    cap_levels = active_sources.withColumn("full_at", col("limit") / col("weight"))
    word_budget, total_weight = source_schedules.agg(
        F.sum("source_size") * float(budget), F.sum("weight")
    ).first()
    uncapped_weight = greatest(lit(total_weight) - col("weight_before"), "weight")
    prefix_sums = _with_prefix_sums(
        cap_levels, [], ["full_at", "source"], "limit", "weight"
    )
    level = prefix_sums.agg(
        F.max((lit(word_budget) - col("limit_before")) / uncapped_weight)
    ).first()[0]
    return source_schedules.withColumn(
        "target", least("limit", col("weight") * (level or 0.0))
    ).drop("limit")


def _segment_area(segment: Column) -> Column:
    return (
        (segment.end - segment.start) * (segment.first_weight + segment.last_weight) / 2
    )


def _invert_schedule_integral(segments: Column, integral: Column) -> Column:
    """Return the position at which a schedule's integral reaches the positive value ``integral``.

    Within a linear segment, this means solving a quadratic equation.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        slope = (segment.last_weight - segment.first_weight) / (
            segment.end - segment.start
        )
        area = least(state.due, _segment_area(segment))
        weight_at_position = sqrt(
            greatest(segment.first_weight**2 + 2 * slope * area, lit(0.0))
        )
        position = segment.start + 2 * area / (
            segment.first_weight + weight_at_position
        )
        next_state = struct((state.due - area).alias("due"), position.alias("position"))
        return when(area > 0, next_state).otherwise(state)

    return aggregate(
        segments,
        struct(integral.alias("due"), lit(0.0).alias("position")),
        consume_segment,
    ).position


def _with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *value_cols: str,
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum within each group, for each name in ``value_cols``.

    To avoid sorting a whole group in one task, rows are split into evenly sized range partitions. Each
    partition computes local prefix sums, and the window that computes the partition offsets processes
    only one row per group and partition.
    """

    def sum_preceding(name: str, window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = materialize_to_scratch(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*group_cols, "slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("slice")
    local_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    offsets = totals.select(
        *group_cols,
        "slice",
        *(
            sum_preceding(name, offset_window).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, local_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*group_cols, "slice"])
        .withColumns(prefix_sums)
        .drop("slice")
    )
