"""Corpus-wide removal of exact and near-duplicate lines using MinHash.

Lines whose MinHash signatures match in any band are candidates. An edge is added when the exact Jaccard
similarity of their character shingles meets the threshold, and distributed union-find computes the
connected components. Each component keeps its first line by ``doc_id`` and line number. Only candidates
are shuffled with their text for this; all other lines are shuffled as hashes.

Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
Blank lines are always kept. A line shorter than a shingle matches only exact duplicates. Null and empty
texts are unchanged. A null ``doc_id`` sorts first. Rows with the same id and text are treated as one
document and get the same result. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from setlake.llm import minhash
from setlake.llm.batches import (
    decode_code_points,
    sizes_to_offsets,
    chunk_by_size,
    find_run_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from setlake.llm.bloom import BloomFilter
from setlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_roots,
    spanning_edges,
)
from setlake.llm.frames import (
    document_key,
    bind_once,
    pack_columns,
    materialize_to_scratch,
    estimate_shard_count,
)
from setlake.operators.joins import skew_join

_TRIM_CHARS = " \t\r"
_CHUNK_BYTES = 1 << 18
_INPUT_BYTES_PER_SHARD = 2 << 20
_ENTRY_BYTES = 16
_MIN_LINE_WEIGHT = 2048
_TILE_KEY_COLUMNS = ["pivot", "block", "turn"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching settings. The default bands find a pair at the default threshold with probability 0.998.

    ``block_chars`` limits how much text a task compares at once; it does not affect which lines are kept.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 16
    band_rows: int = 5
    block_chars: int = 1 << 18

    def recall(self) -> float:
        return 1 - (1 - self.threshold**self.band_rows) ** self.n_bands


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns of ``docs``.

    Adds ``n_lines`` (original line count) and ``n_removed``, overwriting any existing columns with those names.
    """
    kept_lines = materialize_to_scratch(
        _find_canonical_lines(docs, config)
        .groupBy("key")
        .agg(collect_set("line_no").alias("kept"))
    )
    rows = pack_columns(docs).withColumn("key", document_key("row.doc_id", "row.text"))

    def rebuild_text(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(_trim_line(line) == "", i))
        )
        return bind_once(
            sort_array(concat(coalesce("kept", array()), blank_indices)),
            lambda kept_indices: struct(
                array_join(transform(kept_indices, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                array_size(lines).alias("n_lines"),
                (array_size(lines) - array_size(kept_indices)).alias("n_removed"),
            ),
        )

    joined = skew_join(rows, kept_lines, ["key"], "left").select(
        "row", bind_once(split("row.text", "\n"), rebuild_text).alias("new")
    )
    row = col("row").withField("text", col("new.text"))
    for count_col in ("n_lines", "n_removed"):
        row = row.withField(
            count_col, coalesce(col("new")[count_col], lit(0)).cast("bigint")
        )
    return joined.select(row.alias("row")).select("row.*")


def _trim_line(line: Column) -> Column:
    """Trim a line only if it has leading or trailing whitespace, because ``btrim`` scans the whole string."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", _trim_line(col("line"))).filter(col("line") != "")


def _line_hash() -> Column:
    """Hash a line for candidate lookup (``handle``). Collisions are harmless because equality uses a digest."""
    return xxhash64("line")


def _find_canonical_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the ``key`` and ``line_no`` of the first line in each connected component."""
    texts = docs.select(document_key().alias("key"), "text")
    candidates = _find_lsh_candidates(
        _build_sharded_entries(
            texts, config, estimate_shard_count(docs, _INPUT_BYTES_PER_SHARD)
        )
    )
    occurrences = materialize_to_scratch(
        BloomFilter.of_members(candidates, col("handle"))
        .probe(_explode_lines(texts), _line_hash())
        .select(
            struct("key", "line_no").alias("place"),
            substring(unhex(sha2("line", 256)), 1, 16).alias("digest"),
            when(col("possible"), col("line")).alias("line"),
        )
    )
    distinct_lines = materialize_to_scratch(
        occurrences.groupBy("digest")
        .agg(F.min("place").alias("place"), any_value("line").alias("line"))
        .withColumn("node", monotonically_increasing_id())
        .drop("digest")
    )
    candidate_lines = distinct_lines.filter(col("line").isNotNull())
    labels = _cluster_candidates(
        candidate_lines.select("node", _line_hash().alias("handle"), "line"),
        candidates,
        config,
    )
    components = candidate_lines.join(labels, "node", "left").groupBy(
        coalesce("component", "node")
    )
    canonical_lines = components.agg(F.min("place").alias("place"))
    return canonical_lines.select("place.*").union(
        distinct_lines.filter(col("line").isNull()).select("place.*")
    )


def _find_lsh_candidates(entries: DataFrame) -> DataFrame:
    """Return each line hash (``handle``) that shares an LSH bucket, with the bucket's minimum hash as ``pivot``.

    Most buckets contain one line. To find the others, (bucket, hash) entries are sharded by bucket and
    shuffled as packed binary, which is much cheaper than one row per entry. Buckets with the same pivot are
    merged, so two lines that match in every band are compared only once.
    """
    sorted_entries = entries.repartition("shard").sortWithinPartitions("shard")
    collisions = materialize_to_scratch(
        sorted_entries.mapInArrow(
            _find_bucket_collisions, "bucket bigint, handle bigint"
        )
    )
    pivots = collisions.groupBy("bucket").agg(F.min("handle").alias("pivot"))
    return materialize_to_scratch(
        skew_join(collisions, pivots, ["bucket"]).select("pivot", "handle").distinct()
    )


def _build_sharded_entries(
    texts: DataFrame, config: LineMatchConfig, n_shards: int
) -> DataFrame:
    """Build the sharded entries for all lines, sorting each partition first so that retries are deterministic.

    Shard assignment depends on batch contents, and a retried task may receive its rows in a different order.
    If that changed the assignment, shards completed before the executor was lost would be missing entries.
    """
    lines = _explode_lines(texts.sortWithinPartitions("key.text_hash")).select(
        _line_hash().alias("handle"), "line"
    )
    return lines.mapInArrow(
        lambda batches: _build_band_entries(batches, config, n_shards),
        "shard bigint, entries binary",
    )


def _build_band_entries(
    batches: Iterator[pa.RecordBatch], config: LineMatchConfig, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the (bucket, hash) entries for each batch's distinct lines, packed by shard.

    When several lines in a batch share a bucket, one representative goes to the bucket's primary shard and
    all of them go to a salted shard. Even a hot bucket thus adds only one entry per batch to its primary shard.
    """
    for batch in batches:
        entries = _compute_line_bands(
            batch.take(np.unique(batch["handle"].to_numpy(), return_index=True)[1]),
            config,
        )
        entries = entries[np.argsort(entries[:, 0])]
        run_offsets = find_run_offsets(entries[:, 0])
        representatives = entries[run_offsets[:-1]]
        collisions = entries[(np.diff(run_offsets) > 1).repeat(np.diff(run_offsets))]
        shards = (
            np.concatenate(
                [representatives[:, 0], collisions[:, 0] ^ entries[:, 0].sum()]
            )
            % n_shards
        )
        order = np.argsort(shards)
        run_offsets = find_run_offsets(shards[order])
        sorted_entries = np.concatenate([representatives, collisions])[order]
        buffers = [
            None,
            pa.py_buffer(run_offsets.astype(np.int32) * _ENTRY_BYTES),
            pa.py_buffer(sorted_entries),
        ]
        packed_entries = pa.Array.from_buffers(
            pa.binary(), len(run_offsets) - 1, buffers
        )
        yield pa.record_batch(
            [shards[order[run_offsets[:-1]]], packed_entries], ["shard", "entries"]
        )


def _compute_line_bands(lines: pa.RecordBatch, config: LineMatchConfig) -> np.ndarray:
    """Return one (bucket, hash) row per band per line, skipping lines shorter than a shingle."""
    entries = [np.empty((0, 2), np.int64)]
    n_processed = 0
    for texts in iter_text_chunks([lines["line"]], _CHUNK_BYTES):
        code_points, offsets = decode_code_points(texts)
        line_hashes = lines["handle"].to_numpy()[n_processed : n_processed + len(texts)]
        n_processed = n_processed + len(texts)
        lengths = np.diff(offsets)
        if (has_shingle := lengths >= config.shingle_chars).any():
            code_points = code_points[has_shingle.repeat(lengths)]
            offsets = sizes_to_offsets(lengths[has_shingle])
            signatures = minhash.compute_signatures(
                code_points,
                offsets,
                config.shingle_chars,
                config.n_bands * config.band_rows,
            )
            buckets = minhash.compute_band_keys(signatures, config.n_bands).ravel()
            entries.append(
                np.stack(
                    [buckets, line_hashes[has_shingle].repeat(config.n_bands)], axis=1
                )
            )
    return np.concatenate(entries)


def _find_bucket_collisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, shard_offsets in rebatch_by_group(batches, ["shard"]):
        for start, end in pairwise(shard_offsets.tolist()):
            entries = np.frombuffer(
                b"".join(batch["entries"][start:end].to_pylist()), np.int64
            ).reshape(-1, 2)
            buckets, line_hashes = entries[np.argsort(entries[:, 0])].T
            bucket_offsets = find_run_offsets(buckets)
            has_collision = np.minimum.reduceat(
                line_hashes, bucket_offsets[:-1]
            ) != np.maximum.reduceat(line_hashes, bucket_offsets[:-1])
            collision_mask = has_collision.repeat(np.diff(bucket_offsets))
            yield pa.record_batch(
                [buckets[collision_mask], line_hashes[collision_mask]],
                ["bucket", "handle"],
            )


def _cluster_candidates(
    candidate_lines: DataFrame, candidates: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Compute the same components as an all-pairs comparison per pivot, without comparing every pair.

    Each pivot's lines are hash-partitioned into blocks, with the pivot replicated to every block, and compared
    within their block. This connects a true near-duplicate group in linear time. A second pass compares only
    the lines outside the pivot's largest component against the other blocks.
    """
    # The minimum weight caps the lines per block; the maximum keeps the block count from exceeding the line count.
    weight = least(
        greatest(length("line"), lit(_MIN_LINE_WEIGHT)), lit(config.block_chars)
    )
    eligible_lines = candidate_lines.filter(length("line") >= config.shingle_chars)
    members = materialize_to_scratch(
        skew_join(
            candidates,
            eligible_lines.select("handle", "node", weight.alias("weight")),
            ["handle"],
        )
    )
    n_blocks = ceil(F.sum("weight") / config.block_chars).cast("int")
    with_block_counts = skew_join(
        members, members.groupBy("pivot").agg(n_blocks.alias("n_blocks")), ["pivot"]
    )

    def hash_partition_id(count_col: str) -> Column:
        return pmod(F.hash("handle", "pivot"), count_col)

    def all_partition_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_text = skew_join(
            tiles.select(*_TILE_KEY_COLUMNS, "node", "asks"),
            eligible_lines.select("node", "line"),
            ["node"],
        )
        sorted_tiles = with_text.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
            *_TILE_KEY_COLUMNS
        )
        return sorted_tiles.mapInArrow(
            lambda batches: _verify_candidates(batches, config), EDGE_SCHEMA
        )

    block_ids = when(
        col("handle") == col("pivot"), all_partition_ids("n_blocks")
    ).otherwise(array(hash_partition_id("n_blocks")))
    within_block_tiles = with_block_counts.withColumn(
        "block", explode(block_ids)
    ).withColumns({"turn": lit(0), "asks": lit(True)})
    labels = materialize_to_scratch(
        connected_components(find_edges(within_block_tiles))
    )

    multi_block_members = skew_join(
        with_block_counts.filter(col("n_blocks") > 1), labels, ["node"], "left"
    )
    multi_block_members = materialize_to_scratch(
        multi_block_members.withColumn("component", coalesce("component", "node"))
    )
    component_weights = multi_block_members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("pivot").agg(
        F.max(struct("weight", "component")).component.alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / config.block_chars)
        .cast("int")
        .alias("n_turns"),
    )
    unresolved = materialize_to_scratch(
        skew_join(
            multi_block_members,
            largest_components.filter(col("n_turns") > 0),
            ["pivot"],
        )
    )
    if unresolved.isEmpty():
        return labels
    query_lines = unresolved.filter(col("component") != col("largest")).withColumn(
        "block", explode(all_partition_ids("n_blocks"))
    )
    target_lines = unresolved.withColumn("turn", explode(all_partition_ids("n_turns")))
    cross_block_tiles = query_lines.withColumns(
        {"turn": hash_partition_id("n_turns"), "asks": lit(True)}
    ).unionByName(
        target_lines.withColumns(
            {"block": hash_partition_id("n_blocks"), "asks": lit(False)}
        )
    )
    return connected_components(
        find_edges(cross_block_tiles).union(labels.select("component", "node"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], config: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_group(batches, _TILE_KEY_COLUMNS):
        tile_sizes = np.add.reduceat(
            pc.binary_length(batch["line"]).to_numpy(), tile_offsets[:-1]
        )
        for chunk in chunk_by_size(tile_sizes, _CHUNK_BYTES):
            start = tile_offsets[chunk.start]
            end = tile_offsets[chunk.stop]
            yield _find_tile_edges(
                batch[start:end],
                tile_offsets[chunk.start : chunk.stop + 1] - start,
                config,
            )


def _find_tile_edges(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, config: LineMatchConfig
) -> pa.RecordBatch:
    """Return spanning edges that connect the similar lines within each tile of the batch."""
    nodes = batch["node"].to_numpy()
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    code_points, offsets = decode_code_points(
        batch["line"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    local_line_ids = np.arange(len(nodes)) - tile_offsets[:-1].repeat(
        np.diff(tile_offsets)
    )
    line_bits = int(local_line_ids.max()).bit_length()
    entries = minhash.build_shingle_entries(
        code_points, offsets, config.shingle_chars, local_line_ids, line_bits
    )
    pairs = []
    for start, end in pairwise(tile_offsets.tolist()):
        tile_entries = entries[offsets[start] : offsets[end]]
        query_ids = np.flatnonzero(is_query[start:end])
        pairs.append(
            np.add(
                minhash.find_similar_pairs(
                    tile_entries, line_bits, query_ids, config.threshold
                ),
                start,
            )
        )
    return spanning_edges(
        nodes, nodes[find_roots(len(nodes), *np.concatenate(pairs, axis=1))]
    )
