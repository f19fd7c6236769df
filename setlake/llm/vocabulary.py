"""Load byte-level BPE vocabularies from ``tokenizers`` JSON files.

This package represents tokens as *symbols*, numbered in creation order: the 256 bytes, their
end-of-word variants, a filler sentinel that never merges, and then the result of each merge in rank
order. A merge that produces a lower symbol is therefore applied first.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

from setlake.errors import InvalidInputError, MissingConfigError

WORD_END = 256
FILLER = 512
FIRST_MERGE = 513

# The two supported pre-tokenization configs, as they appear in tokenizer files.
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
}
_WORD_END_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tables. ``left``, ``right``, ``n_bytes`` and ``ids`` are indexed by symbol, ``token_bytes`` by token ID."""

    marks_word_ends: bool
    special_ids: dict[str, int]
    pairs: pd.Index
    left: np.ndarray
    right: np.ndarray
    n_bytes: np.ndarray
    ids: np.ndarray
    token_bytes: list[bytes]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged symbol for each pair, or ``FILLER`` if the pair has no merge rule."""
        return (
            self.pairs.get_indexer(left.astype(np.int64) * len(self.ids) + right)
            + FIRST_MERGE
        ).astype(np.int32)


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file. Files with settings that this package cannot reproduce
    exactly are rejected.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingConfigError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    spec = json.loads(Path(directory, name).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec.get("added_tokens") or []
    suffix = model.get("end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or not _matches_config(spec, _WORD_END_CONFIG if suffix else _BYTE_LEVEL_CONFIG)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or (suffix and any(token.get("normalized") for token in added_tokens))
    ):
        raise InvalidInputError(f"{name} is not a plain byte-level BPE tokenizer")
    try:
        return _build_vocabulary(
            model, suffix, {token["content"]: token["id"] for token in added_tokens}
        )
    except KeyError as token:
        raise InvalidInputError(
            f"{name} lacks the token {token}, or uses it before a merge makes it"
        ) from None


def _build_vocabulary(
    model: dict, suffix: str | None, special_ids: dict[str, int]
) -> Vocabulary:
    symbols = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    if suffix:
        symbols |= {char + suffix: WORD_END + byte for char, byte in symbols.items()}
    symbol_bytes = [bytes([symbol % WORD_END]) for symbol in range(FIRST_MERGE)]
    merge_pairs = [(FILLER, FILLER)] * FIRST_MERGE
    for merge in model["merges"]:
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        if symbols.setdefault(first + second, len(merge_pairs)) != len(merge_pairs):
            raise InvalidInputError(f"two merges make the token {first + second!r}")
        merge_pairs.append((symbols[first], symbols[second]))
        symbol_bytes.append(
            symbol_bytes[symbols[first]] + symbol_bytes[symbols[second]]
        )

    ids = np.full(len(merge_pairs), -1, np.int32)
    ids[list(symbols.values())] = [model["vocab"][token] for token in symbols]
    bytes_by_id = dict(zip(ids.tolist(), symbol_bytes)) | {
        token_id: text.encode() for text, token_id in special_ids.items()
    }
    left, right = np.array(merge_pairs, np.int32).T.copy()
    return Vocabulary(
        marks_word_ends=bool(suffix),
        special_ids=special_ids,
        pairs=pd.Index(
            (left.astype(np.int64) * len(merge_pairs) + right)[FIRST_MERGE:]
        ),
        left=left,
        right=right,
        n_bytes=np.array([len(content) for content in symbol_bytes], np.int32),
        ids=ids,
        token_bytes=[
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ],
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer file characters: visible Latin-1 unchanged, the rest sequentially from U+0100."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(256)
    ]


def _matches_config(stated: object, expected: object) -> bool:
    """Check recursively that ``stated`` matches ``expected``, ignoring extra keys."""
    if isinstance(expected, dict):
        return isinstance(stated, dict) and all(
            _matches_config(stated.get(key), value) for key, value in expected.items()
        )
    if isinstance(expected, list):
        return (
            isinstance(stated, list)
            and len(stated) == len(expected)
            and all(map(_matches_config, stated, expected))
        )
    return stated == expected
