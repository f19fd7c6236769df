"""Exact Hamming self-join on a hierarchical index in Gray order (Tang et al., EDBT 2015).

Adjacent values in Gray order share most of their bits. Each index node covers a contiguous range of
that order and stores the range's common ``bits``, with a ``mask`` marking their positions. If two nodes
differ at a position set in both masks, so do all their descendants. A node pair is therefore pruned
as soon as the Hamming distance accumulated during traversal exceeds the limit.

The index is split into pages of bounded size, stored one per row. The pages' own bit patterns are
indexed recursively, and the candidate pairs from one level determine which pages are compared in a
task on the level below. Pages are ranges of the sort order, so a dense cluster simply spans more pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct

from setlake.llm.batches import to_list_array
from setlake.llm.components import EDGE_SCHEMA, spanning_edges, union_find
from setlake.llm.frames import range_partition, materialize_to_scratch, task_count
from setlake.operators.joins import skew_join
from setlake.session import shuffle_width

PAGE_SIZE = 16_384

_PAGE_SCHEMA = (
    "bits bigint, mask bigint, entry_bits array<bigint>, entry_masks array<bigint>"
)
_PAGES_PER_TASK = 256
_PAIRS_PER_STEP = 1 << 15


def gray_rank(bits: Column) -> Column:
    """Return a 64-bit value's rank in the reflected Gray code, minus 2**63 so it sorts as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(1 << 63)))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one column of distinct, non-null 64-bit values, and is read several times.
    Tasks reduce their matching pairs to spanning trees to avoid emitting every pair in a cluster.
    """
    if page_size < 4:
        raise ValueError("page_size must be at least 4")
    leaves = fingerprints.toDF("bits").withColumn("mask", lit(-1).cast("bigint"))
    return _find_candidate_pairs(
        leaves, leaves.count(), max_distance, page_size, spanning=True
    )


def _find_candidate_pairs(
    entries: DataFrame,
    n_entries: int,
    max_distance: int,
    page_size: int,
    spanning: bool,
) -> DataFrame:
    """Return one level's entry pairs that cannot be pruned. Each entry is identified by its first leaf value."""
    spark = entries.sparkSession
    n_tasks = task_count(spark, n_entries, page_size, page_size * _PAGES_PER_TASK)
    ranked = range_partition(
        entries.withColumn("rank", gray_rank(col("bits"))), n_tasks, "rank"
    )
    sorted_entries = ranked.sortWithinPartitions("rank").select("bits", "mask")
    pages = materialize_to_scratch(
        sorted_entries.mapInArrow(
            lambda batches: _pages(batches, page_size), _PAGE_SCHEMA
        )
    )

    page_pairs = pages.select(col("bits").alias("a"), col("bits").alias("b"))
    if (n_pages := pages.count()) > 1:
        cross_page_pairs = _find_candidate_pairs(
            pages.select("bits", "mask"),
            n_pages,
            max_distance,
            page_size,
            spanning=False,
        )
        page_pairs = page_pairs.union(cross_page_pairs).repartition(
            shuffle_width(spark), "a", "b"
        )
    for side in ("a", "b"):
        page = struct("entry_bits", "entry_masks").alias(f"page_{side}")
        page_pairs = skew_join(
            page_pairs, pages.select(col("bits").alias(side), page), [side]
        )
    return page_pairs.mapInArrow(
        lambda batches: _search_page_pairs(batches, max_distance, spanning), EDGE_SCHEMA
    )


def _pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages at the most significant bit change, to maximize each page's shared bits."""
    min_page_size = max(2, page_size // 8)
    bits = masks = np.empty(0, np.int64)
    for batch in batches:
        bits = np.append(bits, batch["bits"].to_numpy())
        masks = np.append(masks, batch["mask"].to_numpy())
        while len(bits) > page_size:
            changed_bits = (
                bits[min_page_size - 1 : page_size]
                ^ bits[min_page_size : page_size + 1]
            )
            split_index = min_page_size + changed_bits.view(np.uint64).argmax()
            yield _build_page(bits[:split_index], masks[:split_index])
            bits = bits[split_index:]
            masks = masks[split_index:]
    if len(bits):
        yield _build_page(bits, masks)


def _build_page(bits: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
    shared_mask = np.bitwise_and.reduce(masks & ~(bits ^ bits[0]), keepdims=True)
    offsets = np.array([0, len(bits)])
    columns = [
        bits[:1],
        shared_mask,
        to_list_array(bits, offsets),
        to_list_array(masks, offsets),
    ]
    return pa.record_batch(columns, ["bits", "mask", "entry_bits", "entry_masks"])


class _TreeLevel(NamedTuple):
    """The nodes at one tree height. ``own`` holds the mask bits that are not covered by the parent's mask."""

    bits: np.ndarray
    masks: np.ndarray
    own: np.ndarray


def _build_tree(page: pa.StructScalar) -> list[_TreeLevel]:
    """Build a binary tree over a page's entries, leaves first. Node ``n`` has children ``2n`` and ``2n + 1``."""
    bits, masks = (
        page[name].values.to_numpy().view(np.uint64)
        for name in ("entry_bits", "entry_masks")
    )
    levels = []
    while len(bits) > 1:
        right_children = np.minimum(np.arange(1, len(bits) + 1, 2), len(bits) - 1)
        parent_masks = (
            masks[::2] & masks[right_children] & ~(bits[::2] ^ bits[right_children])
        )
        levels.append(
            _TreeLevel(bits, masks, masks & ~parent_masks.repeat(2)[: len(bits)])
        )
        bits, masks = bits[::2].copy(), parent_masks
    return [*levels, _TreeLevel(bits, masks, masks)]


def _search_page_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, page_a, page_b in zip(
            *(batch[name] for name in ("a", "b", "page_a", "page_b"))
        ):
            for pairs in _traverse_tree_pair(
                (_build_tree(page_a), _build_tree(page_b)),
                max_distance,
                same_page=a == b,
            ):
                yield (
                    spanning_edges(*union_find(*pairs))
                    if spanning
                    else pa.record_batch(pairs, ["a", "b"])
                )


def _traverse_tree_pair(
    trees: tuple[list[_TreeLevel], list[_TreeLevel]], max_distance: int, same_page: bool
) -> Iterator[list]:
    """Traverse two trees together in bounded batches of node pairs, yielding the unpruned entry pairs."""
    root_a, root_b = (tree[-1] for tree in trees)
    root_distance = np.bitwise_count(
        (root_a.bits ^ root_b.bits) & root_a.masks & root_b.masks
    )
    stack = [
        ([len(tree) - 1 for tree in trees], [np.zeros(1, np.int64)] * 2, root_distance)
    ]
    while stack:
        heights, nodes, distances = stack.pop()
        is_candidate = distances <= max_distance
        if same_page:
            is_candidate &= (nodes[0] << heights[0]) < (
                (nodes[1] + 1) << heights[1]
            ) - 1
        candidate_indices = np.flatnonzero(is_candidate)
        for start in range(0, len(candidate_indices), _PAIRS_PER_STEP):
            batch_indices = candidate_indices[start : start + _PAIRS_PER_STEP]
            pairs = [side[batch_indices] for side in nodes]
            if any(heights):
                stack.append(
                    _expand_higher_nodes(
                        trees, heights, pairs, distances[batch_indices]
                    )
                )
            else:
                yield [
                    tree[0].bits[side].view(np.int64)
                    for tree, side in zip(trees, pairs)
                ]


def _expand_higher_nodes(
    trees, heights: list[int], nodes: list[np.ndarray], distances: np.ndarray
) -> tuple:
    """Replace each pair's higher node with its children, adding the distance over their newly covered bits."""
    side = int(heights[1] > heights[0])
    child_level = trees[side][heights[side] - 1]
    other_level = trees[1 - side][heights[1 - side]]
    has_right_child = 2 * nodes[side] + 1 < len(child_level.bits)
    children = np.concatenate([2 * nodes[side], 2 * nodes[side][has_right_child] + 1])
    other_nodes = np.concatenate([nodes[1 - side], nodes[1 - side][has_right_child]])
    diff_bits = (
        (child_level.bits[children] ^ other_level.bits[other_nodes])
        & child_level.own[children]
        & other_level.masks[other_nodes]
    )
    distances = np.concatenate(
        [distances, distances[has_right_child]]
    ) + np.bitwise_count(diff_bits)
    if side:
        return [heights[0], heights[1] - 1], [other_nodes, children], distances
    return [heights[0] - 1, heights[1]], [children, other_nodes], distances
