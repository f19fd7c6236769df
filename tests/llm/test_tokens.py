"""Test BPE encoding and prefix token counts against the ``tokenizers`` library."""

import hashlib
import json
import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from setlake.errors import InvalidInputError
from setlake.llm import bpe, queries, token_counts, words
from setlake.llm.vocabulary import load_vocabulary
from tests.helpers import final_plan, make_df
from tests.llm.corpora import documents, random_text, with_clashing_columns

TEXT_FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "ing",
        "r",
        "e",
        "l",
        "1",
        "23",
        ".",
        "!!",
        "'",
        "'s",
        "'re",
        "'ll",
        "'RE",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EN QUAD}",
        "\N{ZERO WIDTH SPACE}",
        "\N{BYTE ORDER MARK}",
    ),
    *("\0", "<|endoftext|>", "<|startoftext|>", "<|", "İ", "Σ", "é", "ß", "日本", "😀"),
    *("\N{ANGSTROM SIGN}", "\N{DEVANAGARI LETTER QA}"),
]
# Code point sequences that Unicode normalization composes or reorders.
E_ACUTE = "e\N{COMBINING ACUTE ACCENT}"
COMPOSING = [
    E_ACUTE,
    "\N{COMBINING DOT ABOVE}\N{COMBINING DOT BELOW}",
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
]
LONG_TEXTS = [
    "a" * 100_001,
    "ab" * 30_000 + " " + "=" * 5_000,
    random_text(random.Random(0), 400_000),
]


def make_edge_case_texts(count: int, extra=()) -> list:
    rng = random.Random(1)
    return [
        None,
        "",
        " ",
        *(
            "".join(rng.choices([*TEXT_FRAGMENTS, *extra], k=rng.randint(1, 14)))
            for _ in range(count)
        ),
    ]


def load_reference_tokenizer(name: str):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return (
        tokenizer,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def byte_level():
    return load_vocabulary(queries.ENCODING_TOKENIZER), *load_reference_tokenizer(
        queries.ENCODING_TOKENIZER
    )


@pytest.fixture(scope="module")
def word_ends():
    return (
        load_vocabulary(queries.COUNTING_TOKENIZER),
        load_reference_tokenizer(queries.COUNTING_TOKENIZER)[1],
    )


def test_encoding_matches_reference_and_round_trips(spark, byte_level):
    vocabulary, _, reference_encode = byte_level
    texts = [*make_edge_case_texts(2000, COMPOSING), *LONG_TEXTS, "twice", "twice"]
    encoded_df = documents(spark, texts).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == len(texts)
    assert [
        row.doc_id
        for row in rows
        if row.ids != reference_encode(row.text) or row.decoded != (row.text or "")
    ] == []


def test_partition_exceeding_index_limit_is_encoded_in_blocks(
    spark, byte_level, monkeypatch
):
    vocabulary, _, reference_encode = byte_level
    monkeypatch.setattr(words, "PORTION_BYTES", 200)
    monkeypatch.setattr(words, "_DISTINCT_CHARACTERS", 300)
    rows = (
        documents(spark, make_edge_case_texts(300), 1)
        .select("text", bpe.encode("text", vocabulary))
        .collect()
    )
    assert [ids for _, ids in rows] == [reference_encode(text) for text, _ in rows]


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, byte_level):
    vocabulary, tokenizer, _ = byte_level
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(8)]
        for _ in range(300)
    ]
    df = make_df(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, [50256], [], None, [None, 64, -1]]],
    )
    for ids, text in df.select("ids", bpe.decode("ids", vocabulary)).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == tokenizer.decode(non_negative_ids, skip_special_tokens=False)


@pytest.mark.parametrize("n_texts", [5, 1500])
def test_prefix_token_counts_match_reference(spark, word_ends, n_texts):
    vocabulary, reference_encode = word_ends
    docs = documents(
        spark,
        [
            *make_edge_case_texts(n_texts),
            "a" * 300,
            "unbelievably internationalization",
        ],
    )
    for text, counts in docs.select(
        "text", token_counts.prefix_token_counts("text", vocabulary)
    ).collect():
        assert counts == [
            len(reference_encode(text[: end + 1])) for end in range(len(text or ""))
        ], repr(text)


def test_fit_to_budget_respects_limit_without_splitting_combining_accents(
    spark, word_ends
):
    vocabulary, reference_encode = word_ends
    texts = [*make_edge_case_texts(1000, COMPOSING), *LONG_TEXTS, f"a b c d {E_ACUTE}s"]
    fits = dict(
        documents(spark, texts)
        .select("text", token_counts.fit_to_budget("text", vocabulary, 5))
        .collect()
    )
    for text, fit in fits.items():
        assert fit.n_tokens == len(reference_encode(text))
        assert (
            fit.fit_tokens == len(reference_encode((text or "")[: fit.fit_chars])) <= 5
        )
        assert not (text or "")[fit.fit_chars :].startswith(E_ACUTE[1])


def test_stored_prefix_counts_support_new_budgets_without_reencoding(
    spark, word_ends, tmp_path
):
    vocabulary, reference_encode = word_ends
    counts_df = documents(spark, make_edge_case_texts(200)).withColumn(
        "n", token_counts.prefix_token_counts("text", vocabulary)
    )
    counts_df.write.parquet(str(tmp_path / "counts"))
    result = spark.read.parquet(str(tmp_path / "counts")).select(
        "text",
        col("doc_id") % 7,
        token_counts.truncate(col("text"), col("n"), col("doc_id") % 7),
        token_counts.tokens_in_prefix(col("n"), col("doc_id") % 7),
    )
    assert "Python" not in final_plan(result)
    for text, limit, truncated, n_tokens in result.fillna("").collect():
        assert (
            truncated
            == text[
                : max(
                    end
                    for end in range(len(text) + 1)
                    if len(reference_encode(text[:end])) <= limit
                )
            ]
        )
        assert n_tokens == len(reference_encode(text[:limit]))


def test_handles_empty_input_and_preserves_other_columns(spark, byte_level, word_ends):
    for texts in ([], ["a b"]):
        docs = with_clashing_columns(documents(spark, texts))
        new_columns = {
            "ids": bpe.encode("text", byte_level[0]),
            "fit": token_counts.fit_to_budget("text", word_ends[0], 1),
        }
        rows = docs.withColumns(new_columns).collect()
        assert [(row.key, len(row.ids), tuple(row.fit)) for row in rows] == [
            ("key of 0", 2, (2, 2, 1))
        ] * len(texts)


def test_rejects_unsupported_tokenizers(byte_level, word_ends, tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.ENCODING_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(InvalidInputError):
        load_vocabulary("other.json", str(tmp_path))
    with pytest.raises(ValueError):
        bpe.encode("text", word_ends[0])
    with pytest.raises(ValueError):
        token_counts.prefix_token_counts("text", byte_level[0])


def test_token_counts_on_sample_data(spark, sample_dir, sample_texts, word_ends):
    sizes = {
        doc_id: (len(text.encode()), len(word_ends[1](text)))
        for doc_id, text in sample_texts.items()
    }
    rows = queries.token_counts(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (key, *size, size[1] > 2048) for key, size in sizes.items()
    )
    assert all(
        row.fit_tokens == min(row.n_tokens, 2048) or row.over_limit for row in rows
    )


def test_bpe_round_trip_on_sample_data(spark, sample_dir, sample_texts, byte_level):
    def build_expected_row(doc_id, text):
        ids = byte_level[2](text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = queries.bpe_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        build_expected_row(*document) for document in sample_texts.items()
    )
