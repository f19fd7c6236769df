"""Test that files with multiline records are read losslessly and in parallel."""

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from setlake.errors import InvalidInputError
from setlake.sources.datasets import Dataset, Source
from tests.helpers import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    final_plan,
    jan,
    to_local_path,
    land_file,
    settings,
)

NOTES = Dataset("Catalog", "Notes", "first string, n int, last string")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "x\r",
    '",\n"',
    "a,b",
    "\n\n",
    "城 🧱",
    'a "brick"',
    "long\r\n" * 300,
]


def with_split_size(spark, n_bytes: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(n_bytes),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


def quote_csv_field(text) -> str:
    if text is None or (
        text and not text.startswith('"') and not set(text) & set(",\r\n")
    ):
        return text or ""
    return '"' + text.replace('"', '""') + '"'


@pytest.mark.parametrize("split_bytes", [1_201, 9_001])
def test_csv_with_mixed_line_endings_preserves_values_across_splits(
    spark, zone, split_bytes
):
    rng = random.Random(split_bytes)
    rows = [(rng.choice(TEXTS), n, rng.choice(TEXTS)) for n in range(150)]
    records = [
        "first,n,last",
        *(
            f"{quote_csv_field(first)},{n},{quote_csv_field(last)}"
            for first, n, last in rows
        ),
    ]
    text = "".join(
        record + rng.choice(["\n", "\r\n", "\r\n\r\n"]) for record in records
    )
    land_file(zone, NOTES, jan(2), text)
    with with_split_size(spark, split_bytes):
        df = zone.read(NOTES, jan(2))
        assert_rows_equal(df, rows)
        assert df.select(spark_partition_id()).distinct().count() > 2


def test_single_line_records_need_no_shuffle_or_python_udf(spark, zone):
    land_file(zone, NOTES, jan(2), "first,n,last\n" + '"a,b",1,c\r\n' * 500)
    with with_split_size(spark, 1000):
        df = zone.read(NOTES, jan(2))
        assert_rows_equal(df, [("a,b", 1, "c")] * 500)
        assert "Exchange" not in final_plan(df) and "Arrow" not in final_plan(df)


def test_header_can_follow_empty_lines_span_splits_and_repeat(spark, zone):
    header = 'n,"two\nlines"\n'
    land_file(zone, NOTES, jan(2), "\r\n" * 5 + header + "1,a\n" + header + "2,b")
    with with_split_size(spark, 7):
        df = zone.read(NOTES, jan(2))
        assert df.columns == ["n", "two\nlines"]
        assert_rows_equal(df, [(1, "a"), (2, "b")])


def test_unclosed_quote_is_flagged_as_malformed(spark, zone):
    # The closing quote is intentionally missing.
    land_file(zone, NOTES, jan(2), 'n,last\n1,a\n2,"open\nmore\nend')
    with with_split_size(spark, 7):
        df = zone.read(NOTES, jan(2), checked=True).select(
            "n", "_malformed.record", "_malformed.reason"
        )
        assert_rows_equal(
            df, [(1, None, None), (2, '2,"open\nmore\nend', "a quote is never closed")]
        )


def test_part_files_with_different_headers_are_rejected(zone):
    to_local_path(zone.file(NOTES, jan(2))).mkdir(parents=True)
    for name, text in {"one": "n,last\n1,a\n", "two": "last,n\na,1\n"}.items():
        (to_local_path(zone.file(NOTES, jan(2))) / name).write_text(text)
    with pytest.raises(InvalidInputError, match="different headers"):
        zone.read(NOTES, jan(2))


def test_streaming_csv_preserves_embedded_line_breaks(zone):
    land_file(zone, NOTES, jan(2), 'first,n,last\n"x\r\ny",1,z\r\n')
    rows = []
    zone.stream(NOTES).writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).trigger(availableNow=True).start().awaitTermination()
    assert_rows_equal(rows, [("x\r\ny", 1, "z", jan(2))])


def test_reads_all_documents_from_pretty_printed_json(spark, zone):
    dataset = Source("Notes", "json", multi_line=True).delivering(
        Dataset("Notes", "All")
    )
    documents = [
        {"n": n, "texts": [text, "}]", '\\"{']} for n, text in enumerate(TEXTS)
    ]
    land_file(
        zone,
        dataset,
        jan(2),
        "\r\n".join(json.dumps(doc, indent=doc["n"] % 3 or None) for doc in documents),
    )
    with with_split_size(spark, 300):
        assert_rows_equal(zone.read(dataset, jan(2)), documents)
