"""Test CSV and JSON parsing against Python's csv and json modules. All test data, valid or malformed, is synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, transform

from setlake.functions import csv_text, json_text
from setlake.landing import inference, ingest
from setlake.sources import datasets
from tests.helpers import assert_rows_equal, make_df

FILES_SCHEMA = "path string, content string"
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

csv_tables = st.lists(
    st.lists(st.text('a ,"\\\r\n\té', max_size=5), min_size=1, max_size=4), max_size=4
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\{}[],', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["a", "_end"]), children),
    max_leaves=4,
)
json_objects = st.dictionaries(st.sampled_from(["a", "b", "_end"]), json_values).map(
    json.dumps
)
json_fragments = (
    json_objects
    | json_objects.map(lambda text: text[:-2])
    | st.sampled_from(list(" ,[]{}1'"))
)


def parse_csv(spark, texts):
    files_df = make_df(spark, "n int, content string", list(enumerate(texts))).orderBy(
        "n"
    )
    return [
        row[0]
        for row in files_df.select(
            transform(csv_text.records(col("content")), csv_text.fields)
        ).collect()
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(csv_tables, min_size=20, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parser_round_trips_csv_writer_output(spark, tables, quoting):
    buffers = [io.StringIO() for _ in tables]
    for buffer, table in zip(buffers, tables):
        csv.writer(buffer, quoting=quoting).writerows(table)
    assert parse_csv(spark, [buffer.getvalue() for buffer in buffers]) == tables


def test_large_fields_and_records_are_not_truncated(spark):
    field = 'a"\n,' * 200_000
    quoted = '"' + field.replace('"', '""') + '"'
    assert parse_csv(spark, [quoted + ',"b"' * 50_000]) == [[[field] + ["b"] * 50_000]]


def test_unmatched_quote_does_not_corrupt_subsequent_records(spark):
    assert parse_csv(spark, ['12" ruler,a\nb,c\r\n\n"open,d\ne\rf']) == [
        [['12" ruler', "a"], ["b", "c"], ['"open', "d"], ["e\rf"]]
    ]


def is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(json_fragments, min_size=1, max_size=3).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_is_json_object_matches_stdlib_parser(spark, lines):
    lines = lines + [
        '{"a": 1},{"_end": "1"}',
        '{"a": 1}]',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1, "a": 2}',
        "null",
    ]
    lines_df = make_df(spark, "line string", [(line,) for line in lines])
    assert_rows_equal(
        lines_df.withColumn("ok", json_text.is_json_object(col("line"))),
        [(line, is_object(line)) for line in lines],
    )


def test_malformed_csv_records_are_quarantined_with_their_path(spark, lake):
    path = "z/Catalog/Sets/x/y/z/sets.csv"
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(path, 'year,set_num,year\n+1,007,2\nyear,set_num,year\n"a,\nb",c\n-5,"",\n')],
    )
    curated_table = ingest.ingest_set_catalogs(files_df, lake)
    assert_rows_equal(
        curated_table.read().select("set_num", "year", "name"),
        [("007", None, None), (None, -5, None)],
    )
    assert_rows_equal(
        lake.quarantine(str(datasets.SETS)).read(), [(path, '"a,\nb",c', 2, 3)]
    )


def test_corrupt_json_lines_are_quarantined_and_elements_with_invalid_fields_are_kept(
    spark, lake
):
    path = "z/Users/Sets/2025/01/02/sets.json"
    document = {
        "count": "two",
        "results": [
            {"include_spares": 3, "set": {"year": "old", "set_num": "a"}},
            None,
        ],
    }
    curated_table = ingest.ingest_owned_documents(
        make_df(spark, FILES_SCHEMA, [(path, f"{json.dumps(document)}\n \n{{}}{{}}")]),
        lake,
    )
    assert_rows_equal(
        curated_table.read().select(explode("results.set.set_num")), [("a",), (None,)]
    )
    assert_rows_equal(
        lake.quarantine(str(datasets.OWNED_PAGES)).read(), [(path, "{}{}")]
    )


def test_csv_types_widen_to_fit_every_value(spark):
    content = "a,b,c,d,e,f,g\n007,1,1,TRUE,2024-02-29,,1\n-2147483648,2147483648,1.5,false,,,true\n1\n"
    assert_rows_equal(
        inference.infer_csv_column_types(
            make_df(spark, FILES_SCHEMA, [("x.csv", content)])
        ).drop("path", "position"),
        zip(
            "abcdefg",
            ["int", "bigint", "double", "boolean", "date", "string", "string"],
            [2, 2, 2, 2, 1, 0, 2],
        ),
    )


def test_json_types_are_inferred_at_any_depth(spark):
    nested_json = '{"d":' * 60 + "1" + "}" * 60
    content = f'{{"n": 1, "e": [], "m": [[1e0]], "N": true}}\n{{"n": 9223372036854775808, "N": 1}}\n{nested_json}'
    types_df = inference.infer_json_field_types(
        make_df(spark, FILES_SCHEMA, [("x.json", content)])
    ).drop("path")
    assert_rows_equal(
        types_df.filter("inferred_type != 'struct'"),
        [
            ("n", "double", 2),
            ("N", "string", 2),
            ("e", "array", 1),
            ("e[]", "string", 0),
            ("m", "array", 1),
            ("m[]", "array", 1),
            ("m[][]", "double", 1),
            (".".join("d" * 60), "bigint", 1),
        ],
    )
