"""Decode downloaded payloads: detect their format, validate them and extract their CSV records.

Spark's CSV reader cannot open archives, skip preambles or handle per-file headers, so those steps run
in Python on the executors. Archive members are streamed and returned in chunks, never decompressed
all at once. All later steps, from column selection to casting, use native Spark expressions.
"""

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barograph.functions.parsing import null_if_missing
from barograph.functions.text import contains_phrase

# The line that ends the preamble of a sectioned CSV file.
SECTION_MARKER = "OBSERVATIONS"

_RECORDS_PER_CHUNK = 2_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_HELD = 128 << 20
_MAX_FIELD_SIZE = 2**31 - 1
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_RECORDS_TYPE = pa.list_(pa.list_(pa.string()))
_DECODE_RESULT_SCHEMA = pa.schema(
    {
        "outcome": pa.string(),
        "member_name": pa.string(),
        "header": pa.list_(pa.string()),
        "n_records": pa.int64(),
        "n_hits": pa.list_(pa.int64()),
        "first_record_no": pa.int64(),
    }
)


def payload_kind() -> Column:
    """Classify a download as ``failed``, ``json``, ``zip`` or ``csv`` from its status, content type and payload."""
    body = col("payload")
    status = col("http_status")
    # Checking the first byte rules out nearly every payload without casting the whole body to a string.
    is_json = substring(body, 1, 1).cast("string").rlike(r"[\s{]") & body.cast(
        "string"
    ).rlike(r"^\s*+\{")
    return (
        when(status.isNull() | (status >= 400) | body.isNull(), "failed")
        .when(contains_phrase("content_type", "application/json") | is_json, "json")
        .when(
            contains_phrase("content_type", "application/zip")
            | (substring(body, 1, 2) == lit(b"PK")),
            "zip",
        )
        .otherwise("csv")
    )


def _parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse lines into CSV records, skipping blank lines. Text after a closing quote is appended to its field."""
    last_line = None

    def track_lines() -> Iterator[str]:
        nonlocal last_line
        for last_line in lines:
            yield last_line
        last_line = None

    for record in csv.reader(track_lines()):
        if last_line is None:
            raise csv.Error("the text ends inside quotes")
        if len(record) > 1 or last_line.strip(" \t\r\n"):
            yield record


class UnreadablePayloadError(Exception):
    """The payload has no readable table. The message is ``bad_archive``, ``no_csv_member`` or ``bad_text``."""


class CsvPayload:
    """Reader for the CSV table in a payload: the body itself, or the first ``.csv`` member of an archive."""

    def __init__(self, payload: bytes, kind: str, is_sectioned: bool):
        self.payload = payload
        self.is_archive = kind == "zip"
        self.is_sectioned = is_sectioned
        self.member_name: str | None = None
        self.header: list[str] = []

    def _open(self) -> BinaryIO:
        if not self.is_archive:
            return io.BytesIO(self.payload)
        archive = zipfile.ZipFile(io.BytesIO(self.payload))
        for member in archive.infolist():
            if member.filename.lower().endswith(".csv"):
                self.member_name = member.filename
                return archive.open(member)
        raise UnreadablePayloadError("no_csv_member")

    def _text(self) -> io.TextIOWrapper:
        return io.TextIOWrapper(self._open(), encoding="utf-8-sig", newline="")

    def _table_lines(self) -> Iterable[str]:
        if self.is_sectioned:
            lines = self._text()
            has_marker = any(
                line.strip().strip('"').upper() == SECTION_MARKER for line in lines
            )
            if has_marker and (next_line := lines.readline()):
                return chain([next_line], lines)
        return self._text()

    def _checked_chunks(self) -> Iterator[list[list[str]]]:
        csv.field_size_limit(_MAX_FIELD_SIZE)
        records = _parse_csv_records(self._table_lines())
        self.header = next(records, [])
        if not self.header:
            raise csv.Error("no header")
        while chunk := list(islice(records, _RECORDS_PER_CHUNK)):
            if max(map(len, chunk)) > len(self.header):
                raise csv.Error("a record is wider than the header")
            yield chunk

    def chunks(self) -> Iterator[list[list[str]]]:
        """Yield the data records in chunks. ``header`` is set before the first chunk is yielded."""
        try:
            try:
                yield from self._checked_chunks()
            except (csv.Error, UnicodeDecodeError) as error:
                # A corrupt member first surfaces as a parse error, so read to EOF to verify its checksum.
                member = self._open()
                while member.read(io.DEFAULT_BUFFER_SIZE):
                    continue
                raise UnreadablePayloadError("bad_text") from error
        except _ARCHIVE_ERRORS as error:
            self.member_name = None
            raise UnreadablePayloadError("bad_archive") from error


def _decode(
    reader: CsvPayload, phrase: str, search_columns: Sequence[str], with_records: bool
) -> tuple[dict, Iterable]:
    """Scan a payload and return its metadata and, if it is readable, its record chunks.

    Chunks are buffered until every record is validated. A table is read twice only if it exceeds the buffer limit.
    """
    n_records = 0
    n_hits = dict.fromkeys(search_columns, 0)
    buffered = []
    n_bytes = 0
    try:
        for chunk in reader.chunks():
            n_records += len(chunk)
            for name in n_hits.keys() & reader.header:
                position = reader.header.index(name)
                n_hits[name] += sum(
                    phrase in record[position]
                    for record in chunk
                    if position < len(record)
                )
            if with_records and n_bytes <= _BYTES_HELD:
                buffered.append(pa.array([chunk], _RECORDS_TYPE))
                n_bytes += buffered[-1].nbytes
    except UnreadablePayloadError as error:
        return {"outcome": str(error), "member_name": reader.member_name}, []
    metadata = {
        "header": reader.header,
        "n_records": n_records,
        "n_hits": list(n_hits.values()),
    }
    chunks = (
        buffered
        if n_bytes <= _BYTES_HELD
        else (pa.array([chunk], _RECORDS_TYPE) for chunk in reader.chunks())
    )
    return {"outcome": "ok", "member_name": reader.member_name, **metadata}, chunks


def decode_payloads(
    files: DataFrame,
    phrase: str = "",
    search_columns: Sequence[str] = (),
    with_records: bool = True,
) -> DataFrame:
    """Decode each ``payload`` without a shuffle. ``files`` must also have ``payload_kind`` and ``is_sectioned``.

    Every file produces one row with its ``outcome``, ``member_name``, ``header``, ``n_records`` and ``n_hits``
    (the records containing ``phrase``, counted per search column). These are null for kinds other than ``zip``
    and ``csv``. Unreadable files are reported in ``outcome`` and never raise. Readable files also produce a copy
    of that row for each chunk of ``records``, starting at ``first_record_no``.
    """
    passthrough_schema = files.drop("payload").schema
    passthrough_names = passthrough_schema.names
    names = [*passthrough_schema.names, *_DECODE_RESULT_SCHEMA.names, "records"]

    def decode_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, dict, pa.Array]]:
        for row_index, kind in enumerate(batch["payload_kind"].to_pylist()):
            metadata, chunks = {}, []
            if kind in ("zip", "csv"):
                reader = CsvPayload(
                    batch["payload"][row_index].as_py(),
                    kind,
                    batch["is_sectioned"][row_index].as_py(),
                )
                metadata, chunks = _decode(reader, phrase, search_columns, with_records)
            yield row_index, metadata, pa.nulls(1, _RECORDS_TYPE)
            for chunk_index, chunk in enumerate(chunks):
                yield row_index, metadata | {
                    "first_record_no": chunk_index * _RECORDS_PER_CHUNK + 1
                }, chunk

    def build_batch(source: pa.RecordBatch, pending: list[tuple]) -> pa.RecordBatch:
        indices, metadata, chunks = zip(*pending)
        parts = source.select(passthrough_names).take(
            list(indices)
        ), pa.RecordBatch.from_pylist(metadata, _DECODE_RESULT_SCHEMA)
        return pa.record_batch(
            [*parts[0].columns, *parts[1].columns, pa.concat_arrays(chunks)],
            names=names,
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_bytes = [], 0
            for row in decode_rows(batch):
                pending.append(row)
                if (n_bytes := n_bytes + row[2].nbytes) >= _BYTES_PER_BATCH:
                    yield build_batch(batch, pending)
                    pending, n_bytes = [], 0
            if pending:
                yield build_batch(batch, pending)

    decoded_schema = from_arrow_schema(
        _DECODE_RESULT_SCHEMA.append(pa.field("records", _RECORDS_TYPE))
    )
    return files.mapInArrow(
        decode_partition,
        StructType([*passthrough_schema.toNullable(), *decoded_schema]),
    )


def header_position(name: str | Column) -> Column:
    """Return the zero-based index of the first column with this name in ``header``, or -1 if there is none."""
    return (array_position("header", name) - 1).cast("int")


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with its ``record_no`` in the file and its raw ``cells``."""
    exploded = chunks.select("*", posexplode("records").alias("_offset", "cells"))
    numbered = exploded.withColumn("record_no", col("first_record_no") + col("_offset"))
    return numbered.drop("records", "first_record_no", "_offset")


def select_cells(
    chunks: DataFrame, kept: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record with the ``kept`` columns, ``record_no`` and a string column per position.

    Positions are evaluated once per chunk. Absent columns, short records and missing values produce null.
    """
    with_positions = chunks.select(
        *kept, "first_record_no", "records", array(*positions.values()).alias("_at")
    )
    cells = (
        null_if_missing(expr(f"get(cells, _at[{i}])")).alias(name)
        for i, name in enumerate(positions)
    )
    return explode_records(with_positions).select(*kept, "record_no", *cells)
