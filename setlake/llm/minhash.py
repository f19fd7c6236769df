"""Vectorized character shingling: MinHash banding to find candidates and exact Jaccard to verify them.

Lines are concatenated into one code point array with offsets. Each line must be at least one shingle long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from setlake.llm.batches import find_run_offsets, splitmix64_finalize

_EMPTY_BIN = np.iinfo(np.uint32).max
_COLUMNS_PER_STEP = 4096


def compute_signatures(
    code_points: np.ndarray, offsets: np.ndarray, shingle_chars: int, n_bins: int
) -> np.ndarray:
    """Return one MinHash signature per line. Two lines match in a bin with probability equal to their Jaccard similarity.

    Uses one permutation hashing: each shingle is hashed once into one bin (Li, Owen and Zhang, NeurIPS 2012).
    Each empty bin is densified from the first non-empty bin in its own random order (Shrivastava, ICML 2017).
    """
    characters = code_points.view(np.uint32)
    n_windows = len(code_points) - shingle_chars + 1
    hashes = np.zeros(n_windows, np.uint32)
    for start in range(shingle_chars):
        hashes ^= characters[start : start + n_windows]
        hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> 16

    n_lines = len(offsets) - 1
    slots = (np.arange(n_lines) * n_bins).repeat(np.diff(offsets))
    slots[:n_windows] += (hashes & 0xFFFF) * np.uint32(n_bins) >> 16
    # Route windows that cross a line boundary to an extra slot, which is discarded.
    slots[offsets[1:, None] - np.arange(1, shingle_chars)] = n_lines * n_bins
    min_hashes = np.full(n_lines * n_bins + 1, _EMPTY_BIN, np.uint32)
    np.minimum.at(min_hashes, slots[:n_windows], hashes >> 1)

    signatures = min_hashes[:-1].copy()
    empty_slots = np.flatnonzero(min_hashes[:-1] == _EMPTY_BIN)
    empty_bins = empty_slots % n_bins
    bin_ids = np.arange(n_bins)
    for source_bins in np.random.default_rng(0).permuted(
        np.tile(bin_ids[:, None], n_bins), axis=0
    ):
        if not len(empty_slots):
            break
        signatures[empty_slots] = source_hashes = min_hashes[
            empty_slots + (source_bins - bin_ids)[empty_bins]
        ]
        still_empty = np.flatnonzero(source_hashes == _EMPTY_BIN)
        empty_slots = empty_slots[still_empty]
        empty_bins = empty_bins[still_empty]
    return signatures.reshape(n_lines, n_bins)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit key, using a different seed per band."""
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) ^ values
    return splitmix64_finalize(keys).view(np.int64)


def build_shingle_entries(
    code_points: np.ndarray,
    offsets: np.ndarray,
    shingle_chars: int,
    line_ids: np.ndarray,
    line_bits: int,
) -> np.ndarray:
    """Pack the shingle starting at each character and its line's id from ``line_ids`` into one integer.

    Shingles are encoded over the input's alphabet rather than hashed, so equal integers imply equal text.
    Positions too close to the end of a line for a full shingle repeat the line's last shingle.
    """
    is_present = np.bincount(code_points) > 0
    char_ids = (np.cumsum(is_present) - 1)[code_points]
    alphabet_size = int(is_present.sum())
    digits = [(char_ids[start:], alphabet_size) for start in range(1, shingle_chars)]
    entries, n_values = char_ids.copy(), alphabet_size
    for digit, base in [*digits, (line_ids.repeat(np.diff(offsets)), 1 << line_bits)]:
        if n_values * base >= 1 << 63:
            encoded = pa.array(entries).dictionary_encode()
            entries = encoded.indices.to_numpy().astype(np.int64)
            n_values = len(encoded.dictionary)
        entries *= base
        entries[: len(digit)] += digit
        n_values *= base
    entries[offsets[1:, None] - np.arange(1, shingle_chars)] = entries[
        offsets[1:, None] - shingle_chars
    ]
    return entries


def find_similar_pairs(
    entries: np.ndarray, line_bits: int, query_ids: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Pair each line in ``query_ids`` with every line whose shingle Jaccard similarity is at least ``threshold``.

    ``entries`` is the output of ``build_shingle_entries`` with zero-based line ids. Intersection sizes are
    computed as products of an incidence matrix with one column per shingle that occurs in multiple lines.
    """
    entries = np.sort(entries)
    entries = entries[find_run_offsets(entries)[:-1]]
    line_ids = entries & (1 << line_bits) - 1
    shingles = entries >> line_bits
    set_sizes = np.bincount(line_ids)
    # Adjacent entries with the same shingle identify two lines that share it.
    shared_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
    columns = np.zeros(len(shared_indices), np.int64)
    np.cumsum(shared_indices[1:] - shared_indices[:-1] > 1, out=columns[1:])
    intersection_sizes = np.zeros((len(query_ids), len(set_sizes)))
    for start in range(
        0, columns[-1] + 1 if len(shared_indices) else 0, _COLUMNS_PER_STEP
    ):
        chunk = slice(*columns.searchsorted((start, start + _COLUMNS_PER_STEP)))
        entry_indices = shared_indices[chunk]
        chunk_columns = columns[chunk] - start
        matrix = np.zeros((len(set_sizes), chunk_columns[-1] + 1), np.float32)
        matrix[line_ids[entry_indices], chunk_columns] = matrix[
            line_ids[entry_indices + 1], chunk_columns
        ] = 1
        intersection_sizes += matrix[query_ids] @ matrix.T
    query_indices, match_ids = np.nonzero(
        intersection_sizes
        / (set_sizes[query_ids, None] + set_sizes - intersection_sizes)
        >= threshold
    )
    return query_ids[query_indices], match_ids
