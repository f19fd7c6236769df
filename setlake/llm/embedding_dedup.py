"""Near-duplicate embedding detection using lattice LSH, verified by double-precision cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is hashed to its cells (LSH buckets) in all
``LatticeTables``, and the vectors in a cell are compared with one matrix multiplication. An oversized cell is
split into blocks, and each pair of blocks forms a separate *tile*, so no task holds an entire group. A pair
that shares several cells is counted only in the one with the smallest key. Tiles therefore emit just a count
and one edge per vector rather than every pair, and distributed union-find merges the edges into components.

A larger corpus needs more tables, and a vector is shuffled once per cell. Cells are therefore processed in
multiple passes, which limits disk usage to a few copies of the vectors regardless of the number of tables.

A large cluster of near-duplicates takes linear time. Vectors within half the threshold angle of a common
center form a *core*: every pair in it is guaranteed to match, so they are counted instead of compared.

Pairs below the threshold never match. A pair exactly at the threshold is found with probability ``recall``,
and more similar pairs with higher probability. Vectors that are null, empty or zero, or contain a null or
non-finite value, match nothing, and vectors only match others of the same dimension. Repeated rows count as
duplicates of each other. Empty input produces an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from setlake.llm.batches import to_list_array, chunk_by_size, rebatch_by_group
from setlake.llm.components import connected_components, find_roots
from setlake.llm.frames import (
    apply_arrow_udf,
    materialize_to_scratch,
    settled,
    task_count,
)
from setlake.llm.lattice import LatticeTables
from setlake.operators.joins import skew_join
from setlake.operators.merge import union_by_name
from setlake.operators.ranking import top_k

_MATCH_SCHEMA = "node bigint, root bigint, n_links bigint"
_ROWS_PER_TASK = 200_000
_ELEMENTS_PER_STEP = 1 << 21
_SMALL_TILE_SIZE = 128
_VECTORS_PER_CENTER = 31
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 512,
    cells_per_pass: int = 2,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows that match directly, and ``component_id`` is the smallest id in the row's
    connected component. A row is kept if that is its own id; a row with a null id is kept only if its component
    has no non-null id. Each pass shuffles a vector ``cells_per_pass`` times on average; higher values use more
    disk but need fewer scans.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    # Deduplicate on a 128-bit digest to avoid sorting the vectors themselves.
    digest = struct(
        xxhash64(embedding).alias("first"),
        xxhash64(size(embedding), embedding).alias("second"),
    )
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    with_digest = vectors.select(
        "vec_id", embedding, when(is_valid, digest).alias("digest")
    )
    distinct_vectors = (
        with_digest.groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            any_value(embedding).alias("embedding"),
        )
        .filter(col("digest").isNotNull())
    )
    n_nodes = distinct_vectors.count()
    tables = LatticeTables.for_corpus(n_nodes, threshold, recall)
    node_columns = {
        "node": monotonically_increasing_id(),
        "cells": _sorted_cells("embedding", tables),
    }
    with settled(distinct_vectors.withColumns(node_columns)) as hashed:
        cell_sizes = (
            hashed.select(explode("cells").alias("cell")).groupBy("cell").count()
        )
        oversized_cells = materialize_to_scratch(
            cell_sizes.filter(col("count") > block_size)
        )
        cores = _find_dense_cores(hashed, oversized_cells, threshold)
        nodes = materialize_to_scratch(
            hashed.join(cores.drop("copies"), "node", "left")
        )
    layouts = _layouts(nodes, oversized_cells, block_size)
    n_assignments = n_nodes * tables.n_tables * tables.n_cells
    # A pass smaller than one task's capacity saves too little disk to justify a job and has too few tiles to balance.
    n_passes = (
        math.ceil(n_assignments / max(n_nodes * cells_per_pass, _ROWS_PER_TASK)) or 1
    )
    n_tasks = task_count(
        vectors.sparkSession, n_assignments // n_passes, block_size, _ROWS_PER_TASK
    )
    tiles_by_pass = (
        _tiles(nodes, layouts, pass_index, n_passes) for pass_index in range(n_passes)
    )
    matches = union_by_name(
        [
            *(_links_in(tiles, n_tasks, threshold) for tiles in tiles_by_pass),
            _intra_core_edges(cores),
        ]
    )

    labels = connected_components(
        matches.filter("node != root").selectExpr("root AS a", "node AS b").distinct()
    )
    labeled_nodes = nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    with_counts = labeled_nodes.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    component_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_results = skew_join(with_counts, component_ids, ["component"])
    return (
        skew_join(with_digest.drop("embedding"), node_results, ["digest"], "left")
        .select(
            "vec_id",
            (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _find_dense_cores(
    hashed: DataFrame, oversized_cells: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors close to the center of their largest oversized cell, with that cell's key as ``core``.

    The center is the median of a sample of the cell's vectors. Its choice affects performance, not correctness.
    """
    members = skew_join(
        hashed.select("node", explode("cells").alias("cell")), oversized_cells, ["cell"]
    )
    largest_cells = members.groupBy("node").agg(
        F.max(struct("count", "cell")).cell.alias("core")
    )
    center = apply_arrow_udf(
        _compute_centers, "array<double>", collect_list("embedding")
    )
    similarity = apply_arrow_udf(_cosine_similarities, "double", "embedding", "center")
    is_close = similarity >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    with settled(
        hashed.select("node", "copies", "embedding").join(largest_cells, "node")
    ) as candidates:
        sample = top_k(
            candidates, ["core"], [xxhash64("node"), "node"], _VECTORS_PER_CENTER
        )
        centers = sample.groupBy("core").agg(center.alias("center"))
        return materialize_to_scratch(
            skew_join(candidates, centers, ["core"])
            .filter(is_close)
            .select("node", "copies", "core")
        )


def _compute_centers(groups: pa.Array) -> pa.Array:
    def compute_center(vectors: pa.Array) -> np.ndarray:
        unit_vectors = _normalize_vectors(vectors.flatten().to_numpy(), len(vectors))
        median = np.median(unit_vectors, axis=0)
        return median if median.any() else unit_vectors[0]

    return pa.array(
        [compute_center(group.values) for group in groups], pa.list_(pa.float64())
    )


def _cosine_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    similarities = np.empty(len(first))
    for (mask, a), (_, b) in zip(
        _group_by_dimension(first), _group_by_dimension(second)
    ):
        similarities[mask] = np.einsum("ij,ij->i", a, b)
    return pa.array(similarities)


def _intra_core_edges(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    return skew_join(cores, totals, ["core"]).selectExpr(
        "node", "root", "n_rows - copies AS n_links"
    )


def _links_in(tiles: DataFrame, n_tasks: int, threshold: float) -> DataFrame:
    """Materialize one pass's matches, which frees its shuffle files and avoids recomputing it after executor loss."""
    sorted_tiles = tiles.repartition(
        n_tasks, "cell", "low", "high"
    ).sortWithinPartitions("cell", "low", "high", "block")
    return materialize_to_scratch(
        sorted_tiles.mapInArrow(
            lambda batches: _compare_tiles(batches, threshold), _MATCH_SCHEMA
        )
    )


def _layouts(
    nodes: DataFrame, oversized_cells: DataFrame, block_size: int
) -> DataFrame:
    """Return each oversized cell's ``largest`` core and block counts: ``n_closed`` for it, ``n_open`` for the rest."""
    assignments = nodes.select(explode("cells").alias("cell"), "core")
    core_counts = (
        skew_join(assignments, oversized_cells, ["cell"], "left_semi")
        .groupBy("cell", "core")
        .count()
    )
    largest = F.max(when(col("core").isNotNull(), struct("count", "core")))
    largest_size = coalesce(largest["count"], lit(0))
    layouts = core_counts.groupBy("cell").agg(
        largest.core.alias("largest"),
        ceil(largest_size / block_size).cast("int").alias("n_closed"),
        ceil((F.sum("count") - largest_size) / block_size).cast("int").alias("n_open"),
    )
    return materialize_to_scratch(layouts)


def _tiles(
    nodes: DataFrame, layouts: DataFrame, number: int, n_passes: int
) -> DataFrame:
    """Return one row per vector, cell and partner block for one pass, with the vector's ``smaller`` cell keys.

    In an oversized cell, the largest core occupies the last (*closed*) blocks, which are paired only with the *open*
    blocks holding the other vectors. Remaining same-core pairs are skipped by adding the core to ``smaller``.
    """
    pass_cells = F.filter(
        "cells", lambda cell: pmod(xxhash64(cell), n_passes) == number
    )
    assignments = nodes.withColumn("cell", explode(pass_cells))
    assignments = assignments.withColumn(
        "smaller", F.slice("cells", 1, array_position("cells", col("cell")) - 1)
    )
    with_layout = skew_join(assignments, layouts, ["cell"], "left").fillna(
        {"n_closed": 0, "n_open": 1}
    )
    is_closed = col("core") == col("largest")
    n_open = col("n_open")
    n_closed = col("n_closed")
    block = when(is_closed, n_open + pmod(F.hash("node"), n_closed)).otherwise(
        pmod(F.hash("node"), n_open)
    )
    n_partners = when(is_closed, n_open).otherwise(n_open + n_closed)
    core_as_cell = when(col("core").isNotNull(), array(bitwise_not("core"))).otherwise(
        array()
    )
    return (
        with_layout.withColumn("block", block)
        .withColumn(
            "partner", explode(when(n_partners > 0, sequence(lit(0), n_partners - 1)))
        )
        .select(
            "cell",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "block",
            "node",
            "copies",
            "embedding",
            concat("smaller", core_as_cell).alias("smaller"),
        )
    )


def _sorted_cells(embedding_col: str, tables: LatticeTables) -> Column:
    cells_per_vector = tables.n_tables * tables.n_cells

    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            dimensions = pc.list_value_length(batch).to_numpy()
            for chunk in chunk_by_size(
                dimensions + 240 * tables.n_tables * tables.n_blocks, _ELEMENTS_PER_STEP
            ):
                keys = np.empty((len(dimensions[chunk]), cells_per_vector), np.int64)
                for mask, unit_vectors in _group_by_dimension(batch[chunk]):
                    keys[mask] = tables.cells(unit_vectors)
                yield to_list_array(
                    np.sort(keys, axis=1).ravel(),
                    np.arange(len(keys) + 1) * cells_per_vector,
                )

    return apply_arrow_udf(compute_cells, "array<bigint>", embedding_col)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct dimension, yield a row mask and the selected vectors, normalized by ``_normalize_vectors``."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        yield mask, _normalize_vectors(
            vectors.filter(mask).flatten().to_numpy(), mask.sum()
        )


def _normalize_vectors(flat_values: np.ndarray, n_vectors: int) -> np.ndarray:
    """L2-normalize vectors. Doubles are rescaled first, since their squares could overflow or underflow."""
    vectors = flat_values.reshape(n_vectors, -1).astype(np.float64)
    if flat_values.dtype == np.float64:
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each matched vector in a tile, emit its union-find root and the number of rows it matches in that tile."""
    for rows, tile_offsets in rebatch_by_group(batches, ["cell", "low", "high"]):
        nodes, copies, blocks = (
            rows[name].to_numpy() for name in ("node", "copies", "block")
        )
        low = rows["low"].to_numpy()
        high = rows["high"].to_numpy()
        flat_values = rows["embedding"].values.to_numpy()
        offsets = rows["embedding"].offsets.to_numpy()
        matches = []
        for start, end in pairwise(tile_offsets.tolist()):
            if end - start < 2:
                continue
            indices = np.arange(end - start)
            sides = (
                indices[blocks[start:end] == low[start]],
                indices[blocks[start:end] == high[start]],
            )
            unit_vectors = _normalize_vectors(
                flat_values[offsets[start] : offsets[end]], end - start
            )
            a, b = _find_cell_edges(
                unit_vectors, rows["smaller"][start:end], *sides, threshold
            )
            if len(a):
                endpoints = np.concatenate([a, b])
                neighbors = np.concatenate([b, a])
                n_links = np.bincount(
                    endpoints, copies[start + neighbors], end - start
                ).astype(np.int64)
                matched_indices = np.flatnonzero(n_links)
                roots = find_roots(end - start, a, b)[matched_indices]
                matches.append(
                    (
                        nodes[start + matched_indices],
                        nodes[start + roots],
                        n_links[matched_indices],
                    )
                )
        if matches:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*matches)],
                ["node", "root", "n_links"],
            )


def _find_cell_edges(
    unit_vectors: np.ndarray,
    smaller_keys: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs ``a < b`` from ``left`` and ``right`` that meet the threshold and share no smaller cell key."""
    comparisons = [(left, right)]
    if (
        len(unit_vectors) > _SMALL_TILE_SIZE
        and (membership := _shared_cell_matrix(smaller_keys)).size
    ):
        # Skip comparisons among vectors that share the most common smaller key. A tight cluster shares most of its cells.
        in_common_cell = membership[:, membership.sum(axis=0).argmax()] > 0
        comparisons = [
            (left[~in_common_cell[left]], right),
            (left[in_common_cell[left]], right[~in_common_cell[right]]),
        ]
    pairs = [np.empty((2, 0), np.int64)]
    for a, b in comparisons:
        is_match = (unit_vectors[a] @ unit_vectors[b].T >= threshold) & (a[:, None] < b)
        if is_match.any():
            membership = _shared_cell_matrix(smaller_keys)
            matched_rows = np.flatnonzero(is_match.any(axis=1))
            a_indices, b_indices = np.nonzero(
                is_match[matched_rows]
                & (membership[a[matched_rows]] @ membership[b].T == 0)
            )
            pairs.append(np.stack([a[matched_rows[a_indices]], b[b_indices]]))
    return np.concatenate(pairs, axis=1)


def _shared_cell_matrix(smaller_keys: pa.ListArray) -> np.ndarray:
    """Build a binary vector-by-cell membership matrix for the smaller cell keys shared by multiple vectors."""
    _, cell_indices, cell_sizes = np.unique(
        smaller_keys.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    row_indices = np.arange(len(smaller_keys)).repeat(
        np.diff(smaller_keys.offsets.to_numpy())
    )
    is_shared = cell_sizes > 1
    matrix = np.zeros((len(smaller_keys), is_shared.sum()), np.float32)
    matrix[
        row_indices[is_shared[cell_indices]],
        (np.cumsum(is_shared) - 1)[cell_indices[is_shared[cell_indices]]],
    ] = 1
    return matrix
