"""Read and write WARC files (ISO 28500) as DataFrames, and derive records from their responses.

Each record is a row with a string ``header`` (from the version line through the last field) and a binary
``block``. For each response, ``derive_records`` creates a JSON *metadata* record and, if the response has
text, a *conversion* record with that text, as found in WAT and WET files. Records, digests, IDs and JSON
are built with Spark SQL functions; only HTTP bodies and HTML are parsed in Python. No shuffle is required.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    inline,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from setlake.llm.batches import chunk_by_size
from setlake.llm.frames import apply_arrow_udf, limit_arrow_batch_size, bind_once
from setlake.llm.web_text import read_response

_CHUNK_BYTES = 4 << 20
_BLANK_LINE = "\r\n\r\n"
_FILE_RECORD_SCHEMA = "path string, header string, block binary"
_NAME_VALUE_PAIRS_TYPE = "array<struct<name: string, value: string>>"
_RESPONSE_SCHEMA = (
    f"head_length int, status_line string, status int, headers {_NAME_VALUE_PAIRS_TYPE}, media_type string, charset string,"
    f" problem string, title string, metas {_NAME_VALUE_PAIRS_TYPE},"
    " links array<struct<element: string, url: string, text: string>>, text string"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)


def get_header_field(header: Column | str, name: str) -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null."""
    value = regexp_extract(
        header, rf"(?i)\n{name}[ \t]*:((?:[^\n]++|\n(?=[ \t]))*+)", 1
    )
    return nullif(_unfold_header_value(value), lit(""))


def build_header(fields: dict[str, Column]) -> Column:
    """Build a WARC header from the non-null fields, replacing line breaks in values with spaces."""
    lines = (
        concat(lit(f"{name}: "), _unfold_header_value(value.cast("string")))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines)


def digest(content: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 of ``content`` with a ``sha1:`` prefix, following WARC convention."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), bind_once(sha1(content), hex_to_base32))


def record_id(*names: Column) -> Column:
    """Return a deterministic UUIDv5 in the URL namespace, so task retries produce identical records."""
    hashed = sha1(
        concat(lit(uuid.NAMESPACE_URL.bytes), concat_ws(" ", *names).cast("binary"))
    )

    def format_uuid(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        parts = [
            substring(hex_digest, start, length)
            for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return bind_once(hashed, format_uuid)


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from the responses in ``records_df``, skipping other record types.

    Besides ``header`` and ``block``, each row has ``warc_type``, ``record_id``, ``refers_to``, ``concurrent_to``
    (linking a metadata record to its conversion), ``target_uri``, ``block_digest`` and ``source_payload_digest``.
    Both record types reference the response by ID, URI and date, and copy its declared digests. The metadata
    contains all of the response's WARC and HTTP headers in order, plus the recomputed digests.

    A response with a null, non-HTTP or non-text block produces only a metadata record that reports the problem.
    An empty page produces an empty conversion record. Missing fields are omitted and missing digests are
    computed. Rows are not deduplicated, empty input produces empty output, and extra columns are ignored.
    """
    responses_df = records_df.where(
        lower(get_header_field("header", "WARC-Type")) == "response"
    ).select(
        "header",
        coalesce("block", lit(b"")).alias("block"),
        get_header_field("header", "WARC-Record-ID").alias("refers_to"),
        btrim(get_header_field("header", "WARC-Target-URI"), lit("<>")).alias(
            "target_uri"
        ),
        get_header_field("header", "WARC-Date").alias("date"),
    )
    payload = substring("block", col("http.head_length") + 1, F.length("block"))
    parsed_df = responses_df.withColumn(
        "http", _parse_responses("block", "target_uri")
    ).withColumns({"block_digest": digest("block"), "payload_digest": digest(payload)})
    key_columns = [
        col(name) for name in ("refers_to", "target_uri", "date", "block_digest")
    ]
    with_ids_df = parsed_df.withColumns(
        {
            "source_block_digest": coalesce(
                get_header_field("header", "WARC-Block-Digest"), "block_digest"
            ),
            "source_payload_digest": coalesce(
                get_header_field("header", "WARC-Payload-Digest"), "payload_digest"
            ),
            "metadata_id": record_id(lit("metadata"), *key_columns),
            "conversion_id": when(
                col("http.text").isNotNull(), record_id(lit("conversion"), *key_columns)
            ),
        }
    )

    def build_record(
        warc_type: str, media_type: str, content: Column, concurrent_to: Column
    ) -> Column:
        return struct(
            lit(warc_type).alias("warc_type"),
            col(f"{warc_type}_id").alias("record_id"),
            concurrent_to.cast("string").alias("concurrent_to"),
            lit(media_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    derived_records = array(
        build_record(
            "metadata", "application/json", _build_envelope(), col("conversion_id")
        ),
        build_record(
            "conversion", "text/plain; charset=utf-8", col("http.text"), lit(None)
        ),
    )
    header = build_header(
        {
            "WARC-Type": col("warc_type"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("target_uri"),
            "WARC-Refers-To": col("refers_to"),
            "WARC-Concurrent-To": col("concurrent_to"),
            "WARC-Source-Block-Digest": col("source_block_digest"),
            "WARC-Source-Payload-Digest": col("source_payload_digest"),
            "WARC-Block-Digest": col("block_digest"),
            "Content-Type": col("content_type"),
            "Content-Length": F.length("block"),
        }
    )
    source_columns = [
        "refers_to",
        "target_uri",
        "date",
        "source_block_digest",
        "source_payload_digest",
    ]
    return (
        with_ids_df.select(*source_columns, inline(derived_records))
        .where(col("record_id").isNotNull())
        .withColumn("block_digest", digest("block"))
        .select(
            "warc_type",
            "record_id",
            "refers_to",
            "concurrent_to",
            "target_uri",
            "block_digest",
            "source_payload_digest",
            header.alias("header"),
            "block",
        )
    )


def _build_envelope() -> Column:
    def verify_digest(part: str) -> Column:
        """Compare declared and computed digests. Return null if the declared one is missing or not Base32 SHA-1."""
        declared_digest = upper(get_header_field("header", f"WARC-{part}-Digest"))
        is_match = when(
            declared_digest.rlike("^SHA1:[A-Z2-7]{32}$"),
            declared_digest == upper(f"{part}_digest"),
        )
        return is_match.alias(f"{part}_verified")

    def parse_header_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            trim(name).alias("name"),
            _unfold_header_value(substr(line, F.length(name) + 2)).alias("value"),
        )

    lines = F.filter(
        split("header", r"\r?\n(?![ \t])"), lambda line: line.contains(":")
    )
    return to_json(
        struct(
            struct(
                transform(lines, parse_header_line).alias("headers"),
                F.length("block").alias("block_length"),
            ).alias("warc"),
            struct(
                "block_digest",
                "payload_digest",
                verify_digest("block"),
                verify_digest("payload"),
            ).alias("digests"),
            col("http").dropFields("text", "title", "metas", "links").alias("http"),
            struct("http.title", "http.metas", "http.links").alias("page"),
            col("conversion_id").alias("conversion"),
        )
    )


def _unfold_header_value(value: Column) -> Column:
    return btrim(regexp_replace(value, r"[\r\n][\r\n \t]*+", " "), lit(" \t"))


def _parse_responses(block_col: str, url_col: str) -> Column:
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for blocks, urls in batches:
            for chunk in chunk_by_size(
                pc.binary_length(blocks).to_numpy(), _CHUNK_BYTES
            ):
                yield pa.array(
                    map(
                        read_response,
                        blocks[chunk].to_pylist(),
                        urls[chunk].to_pylist(),
                    ),
                    arrow_type,
                )

    return apply_arrow_udf(parse_batches, schema, block_col, url_col)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame of ``path``, ``header`` and ``block``.

    Spark decompresses ``*.gz`` files as a stream, so they can be any size and each task holds only a few
    records at a time. Other files are loaded fully into memory and must be under 2 GB. A corrupt or truncated
    file fails the read with an error that includes its path.
    """
    limit_arrow_batch_size(spark)
    file_path = col("_metadata.file_path").alias("path")
    is_streamed = col("_metadata.file_name").endswith(".gz")
    streamed_df = spark.read.text(
        path, lineSep=_BLANK_LINE, recursiveFileLookup=True
    ).where(is_streamed)
    whole_files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).where(~is_streamed)
    ordered_chunks_df = streamed_df.select(
        file_path, col("value").cast("binary").alias("piece")
    ).union(whole_files_df.select(file_path, "content"))
    return ordered_chunks_df.mapInArrow(_parse_file_records, _FILE_RECORD_SCHEMA)


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (n_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_BLANK_LINE.encode() + chunk)
        return n_read


def _parse_file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["piece"].to_pylist()) for batch in batches
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        records, size = [], 0
        try:
            for header, block in _split_records(
                io.BufferedReader(_ReassembledStream(map(itemgetter(1), file_rows)))
            ):
                records.append({"path": path, "header": header, "block": block})
                if (size := size + len(header) + len(block)) > _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, size = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{path} is no whole web archive: {error}") from error
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _split_records(file: io.BufferedReader) -> Iterator[tuple[str, bytes]]:
    stream = (
        gzip.GzipFile(fileobj=file) if file.peek(2).startswith(b"\x1f\x8b") else file
    )
    for version in filter(bytes.strip, stream):
        lines = [version]
        while (line := stream.readline()).rstrip(b"\r\n"):
            lines.append(line)
        header = b"".join(lines).rstrip(b"\r\n")
        if not version.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            raise ValueError("a record lacks its version or its length")
        if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
            raise ValueError("the last record is cut short")
        yield header.decode(errors="replace"), block


def write_records(
    records_df: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 50_000,
) -> None:
    """Write records to WARC files in a new directory. Spark's text writer passes bytes through unchanged."""
    record_bytes = concat(
        concat("header", lit(_BLANK_LINE)).cast("binary"), coalesce("block", lit(b""))
    )
    writer = (
        records_df.where(col("header").isNotNull())
        .select(record_bytes.cast("string"))
        .write
    )
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression=compression, lineSep=_BLANK_LINE
    )
