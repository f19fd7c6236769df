"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive entries with equal values in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive entries whose sizes sum to at most ``limit``. An oversized entry gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks of about ``max_bytes``. Null texts are treated as empty."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[chunk].cast(pa.large_binary()).fill_null(b"").to_numpy(
                zero_copy_only=False
            ).tolist()


def decode_code_points(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into one code point array and per-text offsets. Invalid UTF-8 becomes U+FFFD."""
    strings = [text.decode(errors="replace") for text in texts]
    return string_to_code_points("".join(strings)), sizes_to_offsets(
        [len(string) for string in strings]
    )


def string_to_code_points(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("utf-32-le"), np.int32)


def code_points_to_string(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group spans batches, yielding each batch with its group offsets.

    The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        if rows.num_rows:
            group_offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))[
                :-1
            ]
            pending = rows.slice(group_offsets[-1])
            if len(group_offsets) > 1:
                yield rows.slice(0, group_offsets[-1]), group_offsets
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
