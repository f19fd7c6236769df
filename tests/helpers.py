"""Shared test helpers for building small DataFrames and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from setlake.sources import datasets
from setlake.sources.archive import SCHEMAS
from setlake.sources.storage import StoragePath

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "#a",
    "\0",
    "null",
    "\\N",
    "007",
]


def jan(day: int) -> date:
    return date(2025, 1, day)


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2025, 1, day, hour, minute, second, microsecond, timezone.utc)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def to_local_path(path) -> Path:
    return Path(str(path).removeprefix("file:"))


def land_file(zone, dataset, day: date, text: str) -> None:
    """Simulate a feed delivery by writing ``text`` verbatim to a single file in the landing zone."""
    path = to_local_path(zone.file(dataset, day))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def land_daily_inputs(
    zone, day: date, owned=("a",), owners=(7,), set_name="Tram"
) -> None:
    """Write the four inputs of a single-owner load to the landing zone."""
    land_file(
        zone,
        datasets.SETS,
        day,
        f"set_num,name,year,theme_id,num_parts,img_url\na,{set_name},1999,1,5,u\n",
    )
    land_file(zone, datasets.THEMES, day, "id,name,parent_id\n1,Town,\n")
    land_file(
        zone,
        datasets.OWNER_PROFILE,
        day,
        "\n".join(json.dumps({"user_id": owner}) for owner in owners),
    )
    land_file(
        zone, datasets.OWNED_PAGES, day, json.dumps({"results": make_results(*owned)})
    )


def make_results(*set_numbers) -> list[dict]:
    return [{"set": {"set_num": number}} for number in set_numbers]


def get_file_mtimes(path) -> dict[Path, int]:
    """Return the modification time of every file under ``path``."""
    return {
        file: file.stat().st_mtime_ns
        for file in to_local_path(path).rglob("*")
        if file.is_file()
    }


def final_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def bag(rows) -> Counter:
    """Convert rows to a multiset of tuples, normalizing timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_normalize_value(row) for row in rows)


def assert_rows_equal(actual, expected) -> None:
    actual, expected = bag(actual), bag(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:5]}\n{len(missing)} absent: {missing[:5]}"


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(actual, expected)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_after_renames(n_renames: int):
    """Return a context manager that lets ``n_renames`` renames (which commit writes) succeed and fails the rest."""
    original_move_to = StoragePath.move_to
    allowed_renames = iter(range(n_renames))

    def rename_or_fail(source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_move_to(source, target)

    return mock.patch.object(StoragePath, "move_to", rename_or_fail)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
