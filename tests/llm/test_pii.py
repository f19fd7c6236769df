"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from setlake.llm import pii, queries
from tests.llm.corpora import assert_no_python_udfs, documents, with_clashing_columns

CARD = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_text(spark, texts, **options) -> dict:
    docs = with_clashing_columns(documents(spark, texts))
    return dict(docs.select("text", pii.find_spans("text", **options)).collect())


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a_%.@@+- ()\n😀é",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "255",
        "256",
        "007",
        "1.2",
        ".3.4",
    ]
    fragments += [CARD, "+1 555", "0134 567"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)),
    ]
    for text, spans in spans_by_text(spark, texts).items():
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), repr(text)


def test_long_runs_and_many_spans(spark):
    many_emails = "😀 a@b.cc " * 30_000
    texts = [
        "1" * 1_000_000,
        "a" * 1_000_000 + " @",
        "1-" * 300_000,
        "+1" + " " * 500_000,
    ]
    texts += ["x@" + "a." * 200_000 + "b", many_emails]
    actual = spans_by_text(spark, texts)
    assert [len(actual[text]) for text in texts] == [0, 0, 0, 0, 1, 30_000]
    assert [span[:3] for span in actual[many_emails]] == reference_spans(many_emails)


def test_validators_accept_or_reject_candidates(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 now": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB83WEST12345698765432": [],
        CARD: ["card"],
        "4111 1111 1111 1112": [],
        "at 2001:db8::8a2e:370:7334.": ["ipv6"],
        "12:30:45 and std::bad and 1:::2:3": [],
    }
    assert {
        text: [span.kind for span in spans]
        for text, spans in spans_by_text(spark, expected).items()
    } == expected


def test_context_words_adjust_the_score(spark):
    expected = {
        f"Visa: {CARD}": [("card", 1.0)],
        f"{CARD} is the order": [("card", 0.4)],
        f"discard {CARD}": [("card", 0.7)],
        f"card{' ' * 50}{CARD}": [("card", 0.7)],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 666-45-6789": [],
        "see 123-45-6789": [],
        "call (212) 555-0147": [("local_phone", 0.6)],
        "call +1 (212) 555-0147": [("phone", 0.9)],
        "212-555-0147": [],
    }
    actual = spans_by_text(spark, expected)
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in actual.items()
    } == expected
    assert (
        len(spans_by_text(spark, ["see 123-45-6789"], min_score=0.3)["see 123-45-6789"])
        == 1
    )


def test_redaction(spark):
    expected = {
        None: "",
        "clean": "clean",
        "😀 a@b.cc, é 10.0.0.1": "😀 <EMAIL>, é <IP>",
    }
    expected["to x@10.0.0.1.org!"] = "to <EMAIL>!"
    assert (
        dict(
            documents(spark, expected)
            .select("text", pii.redact("text", pii.find_spans("text")))
            .collect()
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert spans_by_text(spark, []) == {}


def test_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    result = queries.personal_data(spark, sample_dir)
    assert_no_python_udfs(result)
    assert (
        result.count() == len(sample_texts)
        and result.filter(col("spans") != "").count() > 0
    )
    for row in result.collect():
        spans = reference_spans(sample_texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
