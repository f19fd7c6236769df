"""Containment join: count the sets that each owner's parts cover, without materializing owner-set pairs.

Spark groups owners and sets into blocks, one row each, and cross joins the blocks. Within a task, owners are
stored in bitmaps of 64-bit words, so a single bitwise AND checks a part requirement for 64 owners.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftleft, shiftright, xxhash64

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Owner blocks are split into pages of at most 64 words, so a single mask word can flag the nonzero ones.
OWNERS_PER_PAGE = 64 * 64
PREFILTER_PART_COUNT = 6
WORDS_PER_STEP = 32_768

Block = dict[str, np.ndarray]


def pack_inventory_line(part: Column, quantity: Column, is_spare: Column) -> Column:
    """Pack an inventory line into one bigint.

    ``part`` and ``quantity`` must be positive ints. Lower part IDs are checked first.
    """
    return (
        shiftleft(part.cast("bigint"), 32)
        + shiftleft(quantity.cast("bigint"), 1)
        + is_spare.cast("int")
    )


def unpack_part_and_quantity(packed_line: Column) -> tuple[Column, Column]:
    return shiftright(packed_line, 32), shiftright(
        packed_line.bitwiseAND(0xFFFFFFFF), 1
    )


def build_requirement_blocks(sets: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition sets into encoded blocks.

    ``sets`` must have ``inventory_id``, ``set_num``, ``lines`` and a positive ``n_pieces``.
    """
    bucketed = sets.withColumn("block", pmod(xxhash64("inventory_id"), lit(n_blocks)))
    return (
        bucketed.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_encode_requirements, "needs binary")
    )


def stock_blocks(holdings: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition owners into encoded blocks.

    Each row adds ``copies`` of ``lines`` to the stock of a ``profile_id`` and marks ``inventory_id`` as owned.
    Either ``lines`` or ``inventory_id`` may be null.
    """
    bucketed = holdings.withColumn("block", pmod(xxhash64("profile_id"), lit(n_blocks)))
    return (
        bucketed.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_encode_stock_pages, "pages array<binary>")
    )


def find_covered_sets(stocks: DataFrame, needs: DataFrame) -> DataFrame:
    """Count the covered but unowned sets per owner and set block as ``n_covered``, and return the largest.

    Both inputs should be materialized: tasks read the blocks directly from storage, so none is shuffled.
    """
    block_pairs = stocks.hint("shuffle_replicate_nl").crossJoin(needs)
    return block_pairs.mapInArrow(
        _match_batches,
        "profile_id bigint, n_covered bigint, set_num string, n_pieces bigint",
    )


def _encode_requirements(sets: pa.Table) -> pa.Table:
    """Encode sets, largest first, storing their requirements as indices into the distinct (part, amount) pairs."""
    sets = sets.sort_by([("n_pieces", "descending"), ("set_num", "ascending")])
    keys, quantities = _sum_quantities(
        sets, np.arange(len(sets)), np.ones(len(sets), np.int64), with_spares=False
    )
    amounts, levels, requirements = _encode_part_amounts(keys & 0xFFFFFFFF, quantities)
    offsets = np.searchsorted(keys >> 32, np.arange(len(sets) + 1))
    id_order = np.argsort(sets["inventory_id"].to_numpy())
    block = _serialize_arrays(
        amounts=amounts,
        levels=levels,
        needs=requirements,
        starts=offsets,
        by_id=id_order,
        ids=sets["inventory_id"].to_numpy()[id_order],
        set_num=sets["set_num"].combine_chunks(),
        n_pieces=sets["n_pieces"].combine_chunks(),
    )
    return pa.table({"needs": [block]})


def _encode_stock_pages(holdings: pa.Table) -> pa.Table:
    owner_ids, owner_idx = np.unique(
        holdings["profile_id"].to_numpy(), return_inverse=True
    )
    n_pages = math.ceil(len(owner_ids) / OWNERS_PER_PAGE)
    return pa.table(
        {
            "pages": [
                [
                    _build_bitmap_page(holdings.filter(owner_idx % n_pages == page))
                    for page in range(n_pages)
                ]
            ]
        }
    )


def _build_bitmap_page(holdings: pa.Table) -> bytes:
    """Build a bitmap per (part, amount) of the owners with at least that amount. ``filled`` flags the nonzero words."""
    owner_ids, owner_idx = np.unique(
        holdings["profile_id"].to_numpy(), return_inverse=True
    )
    keys, quantities = _sum_quantities(
        holdings, owner_idx, holdings["copies"].to_numpy(), with_spares=True
    )
    key_owner_idx = keys >> 32
    part_ids = keys & 0xFFFFFFFF
    amounts, levels, max_level_idx = _encode_part_amounts(part_ids, quantities)
    min_level_idx = np.searchsorted(levels, levels >> 32 << 32)[max_level_idx]
    nonzero_masks = np.zeros(len(levels), np.uint64)
    level_indices = []
    words = []
    for word_idx in range(math.ceil(len(owner_ids) / 64)):
        key_slice = slice(
            *np.searchsorted(key_owner_idx, [64 * word_idx, 64 * word_idx + 64])
        )
        deltas = np.zeros(len(levels) + 1, np.uint64)
        np.add.at(deltas, min_level_idx[key_slice], _bit_mask(key_owner_idx[key_slice]))
        np.subtract.at(
            deltas, max_level_idx[key_slice] + 1, _bit_mask(key_owner_idx[key_slice])
        )
        owner_bits = np.cumsum(deltas)
        level_indices.append(np.flatnonzero(owner_bits != 0).astype(np.int32))
        words.append(owner_bits[level_indices[-1]])
        nonzero_masks[level_indices[-1]] |= np.uint64(1 << word_idx)
    words = np.concatenate(words)
    level_indices = np.concatenate(level_indices)
    words = words[np.argsort(level_indices, kind="stable")]
    owned = (
        pa.table({"id": holdings["inventory_id"], "owner": owner_idx})
        .drop_null()
        .sort_by("id")
    )
    return _serialize_arrays(
        owners=owner_ids,
        amounts=amounts,
        levels=levels,
        filled=nonzero_masks,
        words=words,
        owned=owned["id"].to_numpy(),
        owned_by=owned["owner"].to_numpy(),
    )


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prev_serialized_pages, pages = None, []
    for batch in batches:
        for serialized_pages, serialized_sets in zip(batch["pages"], batch["needs"]):
            if prev_serialized_pages is None or not serialized_pages.equals(
                prev_serialized_pages
            ):
                pages.clear()
                pages.extend(
                    _deserialize_arrays(page.as_buffer()) for page in serialized_pages
                )
            prev_serialized_pages, sets = serialized_pages, _deserialize_arrays(
                serialized_sets.as_buffer()
            )
            prefilter_idx = np.minimum(
                sets["starts"][:-1] + np.arange(PREFILTER_PART_COUNT)[:, None],
                sets["starts"][1:] - 1,
            )
            sets["screened"] = sets["needs"].take(prefilter_idx).astype(np.intp)
            yield from (_summarize_coverage(stock, sets) for stock in pages)


def _summarize_coverage(stock: Block, sets: Block) -> pa.RecordBatch:
    counts = np.zeros(len(stock["owners"]), np.int64)
    best_idx = np.full(len(counts), len(sets["ids"]))
    for owner_idx, set_idx in _find_covering_pairs(stock, sets):
        counts += np.bincount(owner_idx, minlength=len(counts))
        np.minimum.at(best_idx, owner_idx, set_idx)
    matched = counts > 0
    return pa.record_batch(
        [
            stock["owners"][matched],
            counts[matched],
            sets["set_num"].take(best_idx[matched]),
            sets["n_pieces"][best_idx[matched]],
        ],
        ["profile_id", "n_covered", "set_num", "n_pieces"],
    )


def _find_covering_pairs(
    stock: Block, sets: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of owners and of the sets they cover but do not own. A cell is a packed (set, word) index."""
    nonzero_masks, word_offsets = _index_nonzero_words(stock, sets)
    # Prefilter: a word can contain an owner who meets all requirements only if it is nonzero for each of them.
    candidate_masks = np.bitwise_and.reduce(nonzero_masks.take(sets["screened"]))
    candidate_sets = np.flatnonzero(candidate_masks != 0)
    chunk_ids = (
        np.cumsum(np.bitwise_count(candidate_masks[candidate_sets]), dtype=np.int64)
        // WORDS_PER_STEP
    )

    match_idx = _search_sorted(sets["ids"], stock["owned"])
    in_block = sets["ids"][match_idx] == stock["owned"]
    owner_idx = stock["owned_by"][in_block]
    owned_cells = sets["by_id"][match_idx[in_block]] << 6 | owner_idx >> 6

    for chunk in filter(
        len, np.split(candidate_sets, np.flatnonzero(np.diff(chunk_ids)) + 1)
    ):
        idx, word_idx = _find_set_bits(candidate_masks[chunk])
        cells = chunk[idx] << 6 | word_idx
        owner_bits = np.full(len(cells), ~np.uint64(0))
        match_idx = np.minimum(np.searchsorted(cells, owned_cells), len(cells) - 1)
        np.bitwise_and.at(
            owner_bits,
            match_idx,
            ~(_bit_mask(owner_idx) * (cells[match_idx] == owned_cells)),
        )
        cursor = sets["starts"][cells >> 6]
        end = sets["starts"][1:][cells >> 6]
        shift = (63 - word_idx).astype(np.uint64)
        active_idx = np.arange(len(cells))
        while len(active_idx):
            level_idx = sets["needs"].take(cursor).astype(np.intp)
            prefix_mask = nonzero_masks.take(level_idx) << shift.take(active_idx)
            stock_bits = stock["words"].take(
                word_offsets.take(level_idx) + np.bitwise_count(prefix_mask)
            ) * (prefix_mask >> 63)
            owner_bits[active_idx] = remaining_bits = (
                owner_bits.take(active_idx) & stock_bits
            )
            cursor += 1
            pending_idx = np.flatnonzero(
                (remaining_bits != 0) & (cursor < end.take(active_idx))
            )
            active_idx = active_idx.take(pending_idx)
            cursor = cursor.take(pending_idx)
        cells = cells[owner_bits != 0]
        owner_bits = owner_bits[owner_bits != 0]
        idx, bit_idx = _find_set_bits(owner_bits)
        yield ((cells & 63) << 6).take(idx) | bit_idx, (cells >> 6).take(idx)


def _index_nonzero_words(stock: Block, sets: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct requirement's mask of nonzero owner words, and the index just before the first of them."""
    search_keys = sets["levels"] & ~0xFFFFFFFF
    search_keys |= np.searchsorted(stock["amounts"], sets["amounts"]).take(
        sets["levels"] & 0xFFFFFFFF
    )
    idx = _search_sorted(stock["levels"], search_keys)
    levels = stock["levels"].take(idx)
    n_words = np.bitwise_count(stock["filled"])
    word_offsets = np.cumsum(n_words, dtype=np.int64) - n_words - 1
    return stock["filled"].take(idx) * (
        (levels >= search_keys) & (levels <= search_keys | 0xFFFFFFFF)
    ), word_offsets.take(idx)


def _sum_quantities(
    table: pa.Table, group_idx: np.ndarray, copies: np.ndarray, with_spares: bool
) -> tuple[np.ndarray, ...]:
    """Sum inventory line quantities by the key ``group_idx << 32 | part``, returning the sorted keys and totals."""
    line_lists = table["lines"].combine_chunks()
    lines = line_lists.flatten().to_numpy()
    lengths = line_lists.value_lengths().fill_null(0).to_numpy()
    keys = np.repeat(group_idx << 32, lengths) | lines >> 32
    quantities = (
        np.repeat(copies, lengths)
        * ((lines & 0xFFFFFFFF) >> 1)
        * (with_spares or lines & 1 == 0)
    )
    order = np.argsort(keys)
    keys = keys[order]
    quantities = quantities[order]
    del order
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    quantities = np.add.reduceat(quantities, run_starts)
    return keys[run_starts[quantities > 0]], quantities[quantities > 0]


def _encode_part_amounts(
    part_ids: np.ndarray, quantities: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode (part, amount) pairs.

    Return the distinct amounts, the distinct (part, amount index) pairs or *levels*, and each entry's level index.
    """
    amounts = np.unique(quantities)
    pairs = pa.array(
        part_ids << 32 | np.searchsorted(amounts, quantities)
    ).dictionary_encode()
    levels, level_indices = np.unique(pairs.dictionary.to_numpy(), return_inverse=True)
    return amounts, levels, level_indices.astype(np.int32)[pairs.indices.to_numpy()]


def _bit_mask(place: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (place & 63).astype(np.uint64)


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit offset of every set bit."""
    bit_indices = np.flatnonzero(
        np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").view(bool)
    )
    return bit_indices >> 6, bit_indices & 63


def _search_sorted(values: np.ndarray, search_keys: np.ndarray) -> np.ndarray:
    """Run a faster, merge-based ``searchsorted`` for sorted ``search_keys``. Keys past the end get the last index."""
    merge_order = np.argsort(np.concatenate([search_keys, values]), kind="stable")
    return np.minimum(
        np.flatnonzero(merge_order < len(search_keys)) - np.arange(len(search_keys)),
        len(values) - 1,
    )


def _serialize_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize arrays into one binary value, which Spark passes through without per-element processing."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(batch)
    pa.default_memory_pool().release_unused()
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(payload: bytes | pa.Buffer) -> Block:
    """Deserialize arrays with the system allocator that NumPy uses, as two allocators would each retain peak memory."""
    batch = pa.ipc.open_stream(
        payload, memory_pool=pa.system_memory_pool()
    ).read_next_batch()
    arrays = {name: batch[name].values for name in batch.schema.names}
    return {
        name: values.to_numpy() if pa.types.is_integer(values.type) else values
        for name, values in arrays.items()
    }
