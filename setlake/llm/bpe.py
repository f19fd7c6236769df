"""Byte-level BPE encoding and decoding.

The encoder stores a partition's distinct words in one linked list of symbols, with an index from each
mergeable pair to its positions. Merges are applied in ascending rank order, each at all its positions
at once, and only the index entries of adjacent pairs are updated. No shuffle is required.

Results match the ``tokenizers`` library without added special tokens. A special token that appears in
a text is encoded as its own id. Null texts and null arrays are treated as empty, and texts are never
truncated. These are column functions, so other columns and duplicate rows do not affect them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from setlake.llm import words
from setlake.llm.batches import (
    decode_code_points,
    string_to_code_points,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    find_run_offsets,
    iter_text_chunks,
)
from setlake.llm.frames import apply_arrow_udf
from setlake.llm.vocabulary import FILLER, Vocabulary

_IDS_PER_CHUNK = 1 << 19


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids."""
    _require_reversible(vocabulary)

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary)

    return apply_arrow_udf(encode_udf, "array<int>", text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, including special tokens. Unknown and null ids are skipped; invalid UTF-8 becomes U+FFFD."""
    _require_reversible(vocabulary)

    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary)
        for batch in batches:
            for chunk in chunk_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy(), _IDS_PER_CHUNK
            ):
                yield decode_ids(batch[chunk])

    return apply_arrow_udf(decode_udf, "string", ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in a single UDF, returning a struct of ``token_ids`` and ``decoded``.

    Spark would run ``encode`` and ``decode`` in separate Python workers and buffer all ids between them.
    """
    _require_reversible(vocabulary)

    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary)
        for ids in _encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids)], ["token_ids", "decoded"]
            )

    return apply_arrow_udf(round_trip_udf, "token_ids array<int>, decoded string", text)


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    char_kinds = words.character_kind_table()
    pretokenized = (
        _pretokenize(texts, char_kinds, vocabulary)
        for texts in iter_text_chunks(batches, words.PORTION_BYTES)
    )
    for ids, text_offsets in words.map_distinct_words(
        pretokenized, lambda *distinct: _encode_words(*distinct, vocabulary)
    ):
        yield to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    tokens = pa.array([*vocabulary.token_bytes, b""], pa.binary())
    unknown_id = len(vocabulary.token_bytes)

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes,
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_ids


def _require_reversible(vocabulary: Vocabulary) -> None:
    if vocabulary.marks_word_ends:
        raise ValueError(
            "this vocabulary drops case and white space; encoding needs one that keeps every byte"
        )


def _pretokenize(
    texts: list[bytes], char_kinds: words.CharacterTable, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping special tokens whole. Return the word array and each text's offset into it."""
    code_points, offsets = decode_code_points(texts)
    special_spans = words.find_special_token_spans(
        code_points, offsets, vocabulary.special_ids
    )
    is_word_start = words.word_starts_keeping_spaces(
        code_points,
        char_kinds[code_points],
        words.positions_to_mask(len(code_points), offsets, special_spans.ravel()),
    )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    return words.to_word_array(code_points, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def _encode_words(
    code_points: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    content, byte_offsets = words.encode_utf8(code_points)
    bounds = byte_offsets[offsets]
    ids = vocabulary.ids[_PairIndex(content, bounds, vocabulary).merge_all()]
    for special_token, token_id in vocabulary.special_ids.items():
        if (
            word_index := words.to_word_array(code_points, offsets)
            .index(string_to_code_points(special_token).tobytes())
            .as_py()
        ) >= 0:
            (
                ids[bounds[word_index]],
                ids[bounds[word_index] + 1 : bounds[word_index + 1]],
            ) = (token_id, -1)
    token_positions = np.flatnonzero(ids >= 0)
    return to_list_array(ids[token_positions], np.searchsorted(token_positions, bounds))


class _PairIndex:
    """Index of mergeable pairs in words stored as linked lists. A pair's position is that of its left symbol.

    Position lists are keyed by the symbol that the pair merges into. A merge only creates pairs of later
    ranks, so each list is processed once. Entries invalidated by other merges are skipped at that point.
    """

    def __init__(self, content: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        sentinel = len(content)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.symbols = np.append(content, np.int32(FILLER))
        self.following = np.minimum(positions + 1, sentinel)
        self.preceding = positions - 1
        self.following[bounds[1:] - 1] = self.preceding[bounds[:-1]] = sentinel
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._file(positions)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbol at each position, or ``FILLER`` if merged into its left neighbor."""
        while self.active:
            self._merge(heapq.heappop(self.active))
        return self.symbols[:-1]

    def _merge(self, symbol: int) -> None:
        left = self.vocabulary.left[symbol]
        right = self.vocabulary.right[symbol]
        positions = np.concatenate(self.occurrences.pop(symbol))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.following[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = symbol, FILLER
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self.preceding[positions]
        self._file(
            np.concatenate(
                [positions, prev_positions[self.symbols[prev_positions] != symbol]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair in a run of one symbol, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.following[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs currently at ``positions`` to the index."""
        merged_symbols = self.vocabulary.merged(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        has_merge = merged_symbols != FILLER
        packed = np.sort(
            merged_symbols[has_merge].astype(np.int64) << 32 | positions[has_merge]
        )
        merged_symbols = packed >> 32
        positions = packed.astype(np.int32)
        bounds = find_run_offsets(merged_symbols)
        for symbol, (start, end) in zip(
            merged_symbols[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if symbol not in self.occurrences:
                self.occurrences[symbol] = []
                heapq.heappush(self.active, symbol)
            self.occurrences[symbol].append(positions[start:end])
