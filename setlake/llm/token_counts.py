"""Compute exact token counts for every prefix of a text using dynamic programming.

Removing the last token from a BPE encoding gives the encoding of the shorter text. A prefix's count is
therefore one more than the count before its last token, and that token can be derived from the last
tokens of shorter prefixes. A single pass builds a lookup table for any truncation or token budget
query. Counts are not monotonic (they can decrease as a word grows), so binary search would not work.

Counts match the ``tokenizers`` library for a lowercasing vocabulary with end-of-word markers, without
adding special tokens; a special token in the text counts as one token. The only invalid truncation points
are inside combining sequences that normalization rewrites; these hold the count at the end of the sequence.
Null text is treated as empty and has no tokens. These are column functions, so they are unaffected by
other columns or duplicate rows and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from tokenizers import normalizers

from setlake.llm import words
from setlake.llm.batches import (
    decode_code_points,
    string_to_code_points,
    to_list_array,
    sizes_to_offsets,
    code_points_to_string,
    iter_text_chunks,
)
from setlake.llm.frames import apply_arrow_udf, bind_once, text_or_empty
from setlake.llm.vocabulary import FILLER, FIRST_MERGE, WORD_END, Vocabulary

# Characters that normalization may compose with the preceding one: marks, Hangul vowels and trailing consonants.
_COMBINING_CHAR_PATTERN = regex.compile(
    r"[\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]"
)
_JOINS, _EXPANDS = 0x110000, 0x110001
_NEVER_SENTINEL = np.iinfo(np.int32).max
_MIN_WORDS_PER_STEP = 64
_POSITIONS_PER_STEP = 1 << 16


def prefix_token_counts(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return an array with one entry per character: the token count of the prefix ending at that character."""
    _require_word_end_markers(vocabulary)

    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts, offsets in _tables(batches, vocabulary):
            yield to_list_array(counts, offsets)

    return apply_arrow_udf(count_prefix_tokens, "array<int>", text)


def tokens_in_prefix(counts: Column, n_characters: Column) -> Column:
    """Look up a prefix's count in stored ``prefix_token_counts``, capping ``n_characters`` at the text length."""
    return coalesce(
        get(counts, least(n_characters, size(counts)).cast("int") - 1), lit(0)
    )


def truncate(text: Column, counts: Column, budget: Column) -> Column:
    """Return the longest prefix with at most ``budget`` tokens, using stored ``prefix_token_counts``."""
    prefix_length = bind_once(
        budget,
        lambda max_tokens: array_max(
            transform(counts, lambda n, i: when(n <= max_tokens, i + 1))
        ),
    )
    return left(text_or_empty(text), coalesce(prefix_length, lit(0)))


def fit_to_budget(text: Column | str, vocabulary: Vocabulary, budget: int) -> Column:
    """Return a struct of the full text's ``n_tokens`` and the ``fit_chars`` and ``fit_tokens`` of its longest prefix
    within ``budget``. The lookup runs inside the UDF, which avoids transferring the count table for a single query.
    """
    _require_word_end_markers(vocabulary)
    if budget < 0:
        raise ValueError("budget must not be negative")

    def find_longest_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts, offsets in _tables(batches, vocabulary):
            # Insert a zero for each text's empty prefix so that at least one prefix always fits.
            table = np.insert(counts, offsets[:-1], 0)
            bounds = offsets + np.arange(len(offsets))
            within_budget = np.flatnonzero(table <= budget)
            longest = within_budget[np.searchsorted(within_budget, bounds[1:]) - 1]
            fields = np.array(
                [table[bounds[1:] - 1], longest - bounds[:-1], table[longest]], np.int64
            )
            yield pa.StructArray.from_arrays(
                list(fields), ["n_tokens", "fit_chars", "fit_tokens"]
            )

    return apply_arrow_udf(
        find_longest_prefixes,
        "n_tokens bigint, fit_chars bigint, fit_tokens bigint",
        text,
    )


def _require_word_end_markers(vocabulary: Vocabulary) -> None:
    if not vocabulary.marks_word_ends:
        raise ValueError("prefix counts need a vocabulary that marks word ends")


class _TextLayout(NamedTuple):
    """Positions in the original texts. ``normal_ends`` maps them to normalized positions when the lengths differ."""

    offsets: np.ndarray
    specials: np.ndarray
    normal_ends: np.ndarray | slice


def _tables(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-character prefix token counts and the text offsets for each chunk of texts."""
    pre_tokenizer = _PreTokenizer(vocabulary)
    solver = _PrefixSolver(vocabulary)
    word_chunks = map(pre_tokenizer.cut, iter_text_chunks(batches, words.PORTION_BYTES))
    for deltas, (offsets, special_spans, normalized_ends) in words.map_distinct_words(
        word_chunks, solver.steps
    ):
        running_counts = np.cumsum(
            np.append(np.int32(0), deltas.values.to_numpy()), dtype=np.int32
        )[normalized_ends]
        if len(special_spans):
            # A partial special token counts as ordinary text; once complete, it counts as one token.
            starts, ends = special_spans.T
            overcounts = np.zeros_like(running_counts)
            overcounts[ends] = running_counts[ends] - running_counts[starts] - 1
            running_counts -= np.cumsum(overcounts, dtype=np.int32)
        yield running_counts[1:] - running_counts[offsets[:-1]].repeat(
            np.diff(offsets)
        ), offsets


class _PreTokenizer:
    """Normalizes texts and splits them into words."""

    def __init__(self, vocabulary: Vocabulary):
        self.specials = vocabulary.special_ids
        self.normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        self.kinds = words.character_kind_table()
        self.normal_forms = words.CharacterTable(self._normal_form, np.int32)

    def _normal_form(self, character: str) -> int:
        normalized = self.normalize(character)
        return (
            _JOINS
            if _COMBINING_CHAR_PATTERN.match(character)
            else ord(normalized) if len(normalized) == 1 else _EXPANDS
        )

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, _TextLayout]:
        raw_codes, offsets = decode_code_points(texts)
        special_spans = words.find_special_token_spans(
            raw_codes, offsets, self.specials
        )
        boundaries = np.concatenate([offsets, special_spans[:, 1]])
        codes = self.normal_forms[raw_codes]
        normalized_ends = slice(None)
        if codes.max(initial=0) >= _JOINS:
            codes, normalized_ends = self._rewrite(
                raw_codes, codes, words.positions_to_mask(len(raw_codes), boundaries)
            )
            boundaries = normalized_ends[boundaries]
        starts = words.word_starts_dropping_spaces(
            codes, self.kinds[codes], words.positions_to_mask(len(codes), boundaries)
        )
        return words.to_word_array(codes, np.flatnonzero(starts)), _TextLayout(
            offsets, special_spans, normalized_ends
        )

    def _rewrite(
        self, raw_codes: np.ndarray, codes: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalize each span that has no one-to-one character mapping as a unit."""
        span_offsets = np.flatnonzero(np.append(codes != _JOINS, True) | boundaries)
        span_indices = np.flatnonzero(
            np.maximum.reduceat(codes, span_offsets[:-1]) >= _JOINS
        )
        raw_text = code_points_to_string(raw_codes)
        mapped_text = code_points_to_string(np.where(codes >= _JOINS, raw_codes, codes))
        widths = np.ones(len(raw_codes), np.int32)
        parts = []
        prev_end = 0
        for start, end in zip(
            span_offsets[span_indices].tolist(), span_offsets[span_indices + 1].tolist()
        ):
            normalized = self.normalize(raw_text[start:end])
            if normalized != mapped_text[start:end]:
                widths[start], widths[start + 1 : end] = len(normalized), 0
                parts += mapped_text[prev_end:start], normalized
                prev_end = end
        return string_to_code_points(
            "".join([*parts, mapped_text[prev_end:]])
        ), sizes_to_offsets(widths).astype(np.int32)


class _PrefixSolver:
    """Dynamic programming solver over the concatenated bytes of distinct words, each preceded by ``FILLER``.

    ``last_tokens[p]`` is the last token and ``counts[p]`` the token count of the word's bytes through
    position ``p``, without an end-of-word marker.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = words.character_kind_table()

    def steps(self, codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the change in prefix token count at each character of each word."""
        non_space = self.kinds[codes] != words.SPACE
        chars = codes[non_space]
        char_offsets = sizes_to_offsets(non_space)[offsets]
        utf8_bytes, byte_offsets = words.encode_utf8(chars)
        bounds = byte_offsets[char_offsets]
        word_indices = np.arange(len(offsets) - 1)
        symbols = np.insert(utf8_bytes.astype(np.int32), bounds[:-1], FILLER)
        last_tokens, counts = self._open_prefixes(
            symbols, bounds[:-1] + word_indices, np.diff(bounds)
        )

        word_starts = char_offsets[:-1]
        n_chars = np.diff(char_offsets)
        char_ends = byte_offsets[1:] + word_indices.repeat(n_chars)
        totals = np.empty(len(chars), np.int32)
        for start in range(0, len(char_ends), _POSITIONS_PER_STEP):
            positions = char_ends[start : start + _POSITIONS_PER_STEP]
            word_end_tokens = self._last_tokens(
                symbols[positions] + WORD_END, positions, last_tokens
            )
            totals[start : start + len(positions)] = (
                counts[positions - self.vocabulary.n_bytes[word_end_tokens]] + 1
            )
        # When truncated to two characters, 're, 've and 'll split into two one-byte words rather than a contraction.
        contraction_starts = word_starts[n_chars == 3]
        contraction_starts = contraction_starts[
            chars[contraction_starts] == words.APOSTROPHE
        ]
        totals[
            contraction_starts[
                self.kinds[chars[contraction_starts + 1]] == words.LETTER
            ]
            + 1
        ] = 2

        non_space_deltas = np.diff(totals, prepend=np.int32(0))
        word_starts = word_starts[n_chars > 0]
        non_space_deltas[word_starts] = totals[word_starts]
        deltas = np.zeros(len(codes), np.int32)
        deltas[non_space] = non_space_deltas
        return to_list_array(deltas, offsets)

    def _open_prefixes(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all words byte by byte, switching to a scalar loop when too few remain for vectorization to help."""
        last_tokens = symbols.copy()
        counts = np.zeros(len(symbols), np.int32)
        ends = positions + lengths
        while len(positions) >= _MIN_WORDS_PER_STEP:
            unfinished = positions < ends
            positions = positions[unfinished] + 1
            ends = ends[unfinished]
            last_tokens[positions] = self._last_tokens(
                symbols[positions], positions, last_tokens
            )
            counts[positions] = (
                counts[positions - self.vocabulary.n_bytes[last_tokens[positions]]] + 1
            )
        self._finish(
            chain.from_iterable(
                map(range, (positions + 1).tolist(), (ends + 1).tolist())
            ),
            last_tokens,
            counts,
        )
        return last_tokens, counts

    def _last_tokens(
        self, tokens: np.ndarray, positions: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Merge the single-byte ``tokens`` at ``positions`` leftwards to find the last token of each prefix.

        Until a merge joins them, the text before a token is encoded independently of that token. Its
        successive final symbols form the right spine of its last token's merge tree. The token merges
        with the earliest of these symbols that is not consumed by another merge first.
        """
        active = np.arange(len(tokens))
        while len(active):
            pending, token = active, tokens[active]
            previous = token
            left_symbol = last_tokens[
                positions[active] - self.vocabulary.n_bytes[token]
            ]
            consumed_by = np.full(len(left_symbol), _NEVER_SENTINEL)
            while len(pending):
                merged = self.vocabulary.merged(left_symbol, token)
                mergeable = np.flatnonzero((merged != FILLER) & (merged < consumed_by))
                tokens[pending[mergeable]] = merged[mergeable]
                non_leaf = np.flatnonzero(left_symbol >= FIRST_MERGE)
                pending = pending[non_leaf]
                token = token[non_leaf]
                consumed_by = left_symbol[non_leaf]
                left_symbol = self.vocabulary.right[consumed_by]
            active = active[tokens[active] != previous]
        return tokens

    def _finish(
        self, positions: Iterable[int], last_tokens: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply the ``_last_tokens`` recurrence one position at a time."""
        vocabulary = self.vocabulary
        last_tokens, counts, right, n_bytes = map(
            memoryview, (last_tokens, counts, vocabulary.right, vocabulary.n_bytes)
        )
        merges = {
            pair: FIRST_MERGE + rank
            for rank, pair in enumerate(vocabulary.pairs.tolist())
        }
        for pos in positions:
            token = None
            while token != last_tokens[pos]:
                token = last_tokens[pos]
                consumed_by = _NEVER_SENTINEL
                left_symbol = last_tokens[pos - n_bytes[token]]
                while left_symbol != FILLER:
                    if (
                        merged := merges.get(
                            left_symbol * len(right) + token, _NEVER_SENTINEL
                        )
                    ) < consumed_by:
                        last_tokens[pos] = merged
                    consumed_by = left_symbol
                    left_symbol = right[left_symbol]
            counts[pos] = counts[pos - n_bytes[token]] + 1
