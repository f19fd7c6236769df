"""Pre-tokenize batches of texts into words for BPE, and dictionary-encode each partition's words.

Texts are concatenated into a single array of code points. ``boundaries`` and ``starts`` are boolean masks,
one element longer than that array, that mark the start of each text and each word respectively.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from setlake.llm.batches import sizes_to_offsets, code_points_to_string

Layout = TypeVar("Layout")

LETTER, NUMBER, SPACE, OTHER = range(4)
APOSTROPHE = ord("'")
PORTION_BYTES = 2 << 20

# English contraction suffixes (after the apostrophe) that are split into separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A partition is processed in multiple blocks if its dictionary size or total word count exceeds these limits.
_DISTINCT_CHARACTERS = 2_000_000
_MAX_BUFFERED_WORDS = 8_000_000


class CharacterTable:
    """Lookup table from code points to non-negative integers, computed and cached on first access."""

    def __init__(self, compute_value: Callable[[str], int], dtype: type):
        self._describe = compute_value
        self._values = np.full(0x110000, -1, dtype)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        values = self._values[codes]
        if values.min(initial=0) >= 0:
            return values
        uncached_codes = np.flatnonzero(np.bincount(codes[values < 0]))
        self._values[uncached_codes] = [
            self._describe(chr(code)) for code in uncached_codes
        ]
        return self._values[codes]


def character_kind_table() -> CharacterTable:
    """Build a table classifying letters, numbers and whitespace with ``tokenizers``, to match its Unicode version."""
    class_removers = [
        normalizers.Replace(Regex(pattern), "")
        for pattern in (r"\p{L}", r"\p{N}", r"\s")
    ]

    def classify(character: str) -> int:
        return next(
            (
                kind
                for kind, remover in enumerate(class_removers)
                if not remover.normalize_str(character)
            ),
            OTHER,
        )

    return CharacterTable(classify, np.int8)


def find_special_token_spans(
    codes: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    """Return the start and end offsets of each special token, using leftmost-longest matching."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    text = code_points_to_string(codes)
    bounds = offsets.tolist()
    spans = [
        match.span()
        for start, end in zip(bounds, bounds[1:])
        for match in pattern.finditer(text, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def positions_to_mask(length: int, *positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(length + 1, bool)
    mask[np.concatenate(positions)] = True
    return mask


def word_starts_keeping_spaces(
    codes: np.ndarray, kinds: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, where words are runs of one character class.

    The last whitespace character before a word is split from its run, and joins the word if it is a space (U+0020).
    """
    starts, last_spaces = _find_runs(kinds, boundaries)
    starts[last_spaces] = True
    starts[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False
    _split_contractions(codes, boundaries, starts)
    return starts


def word_starts_dropping_spaces(
    codes: np.ndarray, kinds: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, where words are runs of one character class or single digits.

    Whitespace produces no tokens and is attached to the following word.
    """
    starts, last_spaces = _find_runs(kinds, boundaries)
    starts[:-1] |= kinds == NUMBER
    _split_contractions(codes, boundaries, starts)
    starts[last_spaces + 1] = False
    return starts


def _find_runs(
    kinds: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of character class run starts, and the last index of each whitespace run not ending its text."""
    changes = kinds[1:] != kinds[:-1]
    starts = boundaries.copy()
    starts[1:-1] |= changes
    return starts, np.flatnonzero(changes & (kinds[:-1] == SPACE) & ~boundaries[1:-1])


def _split_contractions(
    codes: np.ndarray, boundaries: np.ndarray, starts: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((codes == APOSTROPHE) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[codes[matches + offset] == ord(char)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True


def to_word_array(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``codes`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * codes.itemsize), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_distinct_words(
    chunks: Iterable[tuple[pa.Array, Layout]],
    func: Callable[[np.ndarray, np.ndarray], pa.ListArray],
) -> Iterator[tuple[pa.ListArray, Layout]]:
    """Apply ``func`` to a partition's deduplicated words, then map the results back to each chunk's words.

    ``func`` takes the code points and offsets of the distinct words and returns one list per word.
    """
    for dictionary, encoded_chunks in _dictionary_encode_chunks(chunks):
        _, offsets, codes = dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(dictionary) + 1) // 4
        pa.default_memory_pool().release_unused()
        results = func(np.frombuffer(codes or b"", np.int32, offsets[-1]), offsets)
        for indices, layout in encoded_chunks:
            yield results.take(indices), layout
        pa.default_memory_pool().release_unused()


def _dictionary_encode_chunks(
    chunks: Iterable[tuple[pa.Array, Layout]],
) -> Iterator[tuple[pa.Array, list[tuple[pa.Array, Layout]]]]:
    empty = pa.array([], pa.large_binary())
    dictionary, encoded_chunks, n_words = empty, [], 0
    for words, layout in chunks:
        encoded_words = words.dictionary_encode()
        # Indices are assigned in order of first appearance, so those from earlier chunks remain valid.
        combined = pa.concat_arrays(
            [dictionary, encoded_words.dictionary]
        ).dictionary_encode()
        encoded_chunks.append(
            (combined.indices[len(dictionary) :].take(encoded_words.indices), layout)
        )
        dictionary = combined.dictionary
        n_words = n_words + max(len(words), PORTION_BYTES // 16)
        if (
            dictionary.nbytes > 4 * _DISTINCT_CHARACTERS
            or n_words > _MAX_BUFFERED_WORDS
        ):
            yield dictionary, encoded_chunks
            dictionary, encoded_chunks, n_words = empty, [], 0
    if encoded_chunks:
        yield dictionary, encoded_chunks


def encode_utf8(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode code points as UTF-8, returning the bytes and each character's byte offset."""
    widths = (
        np.ones(len(codes), np.int8)
        + (codes > 0x7F)
        + (codes > 0x7FF)
        + (codes > 0xFFFF)
    )
    return np.frombuffer(
        code_points_to_string(codes).encode(), np.uint8
    ), sizes_to_offsets(widths)
