"""Parallel reads of text files with multiline records.

Spark's built-in readers use one task per multiline file, because a task cannot tell whether its split
starts mid-record. Here, a first pass summarizes how each split changes the parser state, and chaining
the summaries gives each split's initial state. A second pass then parses each split into records
locally, shuffling only the fragments of records that cross a split boundary. If the first pass finds
no multiline records, each line is a record and the second pass runs without Python workers.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    left,
    length,
    min_by,
    sort_array,
    struct,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps lines and an initial parser state to the state after each line, where 0 marks the end of a record.
# A dialect must be linear in the state, so that its results for 0 and 1 determine the result for any state.
Dialect = Callable[[pa.Array, int], np.ndarray]

_SPLIT_KEYS = ["file", "start", "length"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# A quote opens a quoted value only at the start of a field, so a stray quote cannot consume later records.
_QUOTED_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_PATTERN = '(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = (
    f'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"{_QUOTED_PATTERN}'
)


def scan_quote_state(lines: pa.Array, state: int) -> np.ndarray:
    """Return the CSV quote state after each line: 1 if it ends inside a quoted field, otherwise 0."""
    if not pc.any(pc.match_substring(lines, '"')).as_py():
        return np.full(len(lines), state)
    opens_quote = _matches(lines, _UNCLOSED_QUOTE_PATTERN)
    if not state and not opens_quote.any():
        return np.zeros(len(lines), int)
    stays_quoted = _matches(
        lines, f'{_QUOTED_PATTERN}(?:"{_UNQUOTED_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?'
    )
    # Each line preserves the state, toggles it, or resets it to a value independent of the previous state.
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(1, len(lines) + 1), 0)
    )
    toggle_counts = np.append(0, np.cumsum(opens_quote & ~stays_quoted))
    return (
        np.append(state, opens_quote)[last_reset]
        + toggle_counts[1:]
        - toggle_counts[last_reset]
    ) % 2


def scan_bracket_depth(lines: pa.Array, state: int) -> np.ndarray:
    """Return the JSON nesting depth after each line. JSON strings never span lines."""
    unquoted = pc.replace_substring_regex(lines, r'"(?:[^"\\]|\\.)*"', "")
    n_opened, n_closed = (
        pc.count_substring_regex(unquoted, pattern).to_numpy()
        for pattern in (r"[\[{]", r"[\]}]")
    )
    return state + np.cumsum(n_opened - n_closed)


class MultilineRecordReader:
    """Reads records verbatim from a file or directory, stripping only the trailing LF or CRLF.

    The constructor runs the first pass, which collects a small summary per split. If ``capture_first``
    is set, ``first_records`` holds the first record of each file that has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dialect: Dialect,
        capture_first: bool = False,
    ):
        # Pin the split size: by default it depends on the executor count, which can change between passes.
        if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
            spark.conf.set(
                _MIN_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)
            )
        self._dialect = dialect
        self._lines = spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS length",
            "CAST(value AS binary) AS line",
        )
        summaries_df = self._lines.mapInArrow(
            lambda batches: _summarize_splits(batches, dialect, capture_first),
            "file bigint, start bigint, length bigint, from_zero bigint, from_one bigint, spans boolean, first binary",
        )
        self._states, self._spans_lines, first_by_file = {}, False, {}
        for file_id, summaries in groupby(
            sorted(summaries_df.collect()), itemgetter(0)
        ):
            state = 0
            for *split, from_zero, from_one, has_multiline, first_record in summaries:
                self._spans_lines |= has_multiline
                end_state = from_zero + state * (from_one - from_zero)
                self._states[tuple(split)], state = (state, end_state), end_state
                first_by_file.setdefault(
                    file_id, first_record and first_record.decode(errors="replace")
                )
        if capture_first and None in first_by_file.values():
            earliest_record = min_by("record", struct("start", "place"))
            first_by_file = dict(
                _decode_records(self._numbered())
                .groupBy("file")
                .agg(earliest_record)
                .collect()
            )
        self.first_records = [record for record in first_by_file.values() if record]

    def read(self) -> DataFrame:
        """Return one row per ``record``, skipping empty lines. An unterminated record runs to the end of its file."""
        records_df = (
            self._numbered()
            if self._spans_lines
            else self._lines.withColumnRenamed("line", "record")
        )
        return _decode_records(records_df).select("record")

    def _numbered(self) -> DataFrame:
        dialect, states = self._dialect, self._states
        schema = "file bigint, start bigint, place bigint, record binary"
        records_df = self._lines.mapInArrow(
            lambda batches: _pieces(batches, dialect, states, whole=True), schema
        )
        if any(map(any, states.values())):
            partial_df = self._lines.mapInArrow(
                lambda batches: _pieces(batches, dialect, states, whole=False), schema
            )
            records_df = records_df.union(_merge_fragments(partial_df))
        return records_df


def _decode_records(records_df: DataFrame) -> DataFrame:
    record = col("record").cast("string")
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records_df.filter(~col("record").isin(b"", b"\r")).withColumn(
        "record", record
    )


def _merge_fragments(partial_df: DataFrame) -> DataFrame:
    """Reassemble records from fragments (at most two per split). A fragment at ``place`` 0 continues the prior one."""
    start_sql = "max(CASE WHEN place > 0 THEN struct(start, place) END) OVER (PARTITION BY file ORDER BY start, place)"
    sorted_texts = sort_array(
        collect_list(struct("start", col("record").cast("string").alias("text")))
    ).text
    grouped = partial_df.withColumn("beginning", expr(start_sql)).groupBy(
        "file", "beginning"
    )
    records_df = grouped.agg(
        array_join(sorted_texts, "\n").cast("binary").alias("record")
    )
    return records_df.select("file", "beginning.*", "record")


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, f"^(?:{pattern})$").to_numpy(
        zero_copy_only=False
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Group a task's lines by input split, preserving their order."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            split_keys = np.stack(
                [batch[name].to_numpy() for name in _SPLIT_KEYS], axis=1
            )
            boundaries = (
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(split_keys)]):
                yield tuple(split_keys[start].tolist()), batch["line"][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], dialect: Dialect, capture_first: bool
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches):
        end_states, has_multiline, first_record = [0, 1], False, None
        for chunk_index, lines in enumerate(chunks):
            line_states = {state: dialect(lines, state) for state in set(end_states)}
            if capture_first and chunk_index == split[1] == 0:
                head = _join_lines(
                    lines, np.flatnonzero(line_states[0] == 0)[:1]
                ).to_pylist()
                first_record = head[0].removesuffix(b"\r") or None if head else None
            has_multiline |= bool(line_states[end_states[0]].any())
            end_states = [int(line_states[state][-1]) for state in end_states]
        columns = [
            *([value] for value in (*split, *end_states, has_multiline)),
            pa.array([first_record], pa.binary()),
        ]
        yield pa.record_batch(
            columns, [*_SPLIT_KEYS, "from_zero", "from_one", "spans", "first"]
        )


def _pieces(
    batches: Iterator[pa.RecordBatch], dialect: Dialect, states: dict, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records if ``whole`` is set, otherwise the fragments at its boundaries."""
    for split, chunks in _iter_splits(batches):
        if split not in states:
            raise RuntimeError(
                "a file, or the way that it is split, changed while it was being read"
            )
        if whole or any(states[split]):
            for position, records, is_complete in _split_records(
                chunks, dialect, states[split][0]
            ):
                if is_complete == whole:
                    file_ids, offsets = (
                        np.full(len(records), value) for value in split[:2]
                    )
                    positions = position + np.arange(len(records))
                    yield pa.record_batch(
                        {
                            "file": file_ids,
                            "start": offsets,
                            "place": positions,
                            "record": records,
                        }
                    )


def _split_records(
    chunks: Iterator[pa.Array], dialect: Dialect, state: int
) -> Iterator[tuple[int, pa.Array, bool]]:
    """Yield (first position, records, is complete) tuples. Records that start in the split are numbered from 1."""
    position, buffer = int(state == 0), []
    for lines in chunks:
        line_states = dialect(lines, state)
        state = int(line_states[-1])
        end_indices = np.flatnonzero(line_states == 0) + sum(map(len, buffer))
        buffer.append(lines)
        if len(end_indices):
            lines = pa.concat_arrays(buffer)
            records = _join_lines(lines, end_indices)
            buffer = [lines[end_indices[-1] + 1 :]]
            if position == 0:
                yield 0, records[:1], False
                position, records = 1, records[1:]
            yield position, records, True
            position += len(records)
    if n_lines := sum(map(len, buffer)):
        yield position, _join_lines(
            pa.concat_arrays(buffer), np.array([n_lines - 1])
        ), False


def _join_lines(lines: pa.Array, end_indices: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_indices + 1).astype(np.int32), lines),
        b"\n",
    )
