"""WARC archives: write pages, read records, and deduplicate payloads using revisit records.

Only headers are shuffled. Payloads are streamed from file to file by the task that processes the archive.
"""

import io
import posixpath
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from barograph.llm.frames import materialise, text_bytes
from barograph.llm.task_files import resolve_filesystem, published_file
from barograph.llm.warc_records import Record, read_records, sha1_base32
from barograph.operators.joins import salted_join
from barograph.storage.files import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 8 << 20
_HEADER_BYTES = 1024

_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_HEADER_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "stored_bytes": pa.int64(),
    }
)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _format_timestamp(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder, which must be new or empty, and return its fully qualified path."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(
            f"{folder} is not empty; archives are only written to a new or empty folder."
        )
    location.make_folder()
    return location.qualified_path()


def _write_archive(
    folder: str, name: str, records: Iterable[Record], now: str, size_limit: float
) -> pa.RecordBatch:
    """Write a ``warcinfo`` record followed by ``records``, stopping once the file reaches ``size_limit`` bytes."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, name),
        "WARC-Date": now,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record(
        list(fields.items()), b"software: barograph\r\nformat: WARC File Format 1.1\r\n"
    )
    with published_file(folder, name) as stream:
        n_records, n_bytes = 0, stream.write(warcinfo.to_gzip())
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record.to_gzip())
            if n_bytes >= size_limit:
                break
    return pa.record_batch(
        [[f"{folder}/{name}"], [n_records], [n_bytes]], schema=_MANIFEST_SCHEMA
    )


def _read_archive_records(archive: str) -> Iterator[Record]:
    filesystem, path = resolve_filesystem(archive)
    with filesystem.open_input_stream(path) as stream:
        yield from read_records(io.BufferedReader(stream, 1 << 20), archive)


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archive paths in a folder. Spark distributes them across tasks by file size."""
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select(col("path").alias("archive"))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a response record, in files of about ``archive_bytes``.

    Requires no shuffle. Returns a manifest with ``archive``, ``n_records`` and ``n_bytes``; empty input writes no
    files. Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Invalid URL
    characters, such as line breaks, are percent-encoded. A non-null ``page_id`` is stored in ``WARC-Page-ID``.
    Duplicate rows are written as separate records with distinct record IDs.
    """
    folder, now = _prepare_output_folder(pages.sparkSession, folder), _format_timestamp(
        captured_at
    )

    def build_response(page: dict, *position: int) -> Record:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(folder, *position),
            "WARC-Date": now,
            "WARC-Target-URI": quote(page["url"], safe=string.punctuation)
            or "about:blank",
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{sha1_base32(page['html'])}",
            "Content-Type": "application/http; msgtype=response",
        }
        return Record(
            [], _HTTP_HEADER_TEMPLATE % len(page["html"]) + page["html"]
        ).with_fields(fields)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (page for batch in batches for page in batch.to_pylist())
        records = (
            build_response(page, partition_id, row_no)
            for row_no, page in enumerate(rows)
        )
        for file_no, first_record in zip(count(), records):
            name = f"pages-{partition_id:06}-{file_no:04}.warc.gz"
            yield _write_archive(
                folder, name, chain([first_record], records), now, archive_bytes
            )

    content = pages.select(
        col("page_id").cast("long"),
        *(text_bytes(name).alias(name) for name in ("url", "html")),
    )
    return materialise(
        content.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _record_to_row(record: Record) -> dict | None:
    """Convert a response or revisit record to a row, or return ``None`` for other record types.

    The payload digest is computed for responses and read from the header for revisits.
    """
    fields = record.by_name()
    if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
        return None
    payload = record.parts()[1]
    page_id = fields.get("warc-page-id")
    header_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": (
            sha1_base32(payload) if record_type == "response" else header_digest
        ),
        "stored_bytes": len(payload),
        "payload": payload,
    }


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a possibly empty folder.

    Each row contains ``archive``, ``record_no``, ``record_type``, ``record_id``, ``page_id``, ``url``,
    ``captured_at``, ``payload_digest`` (Base32 SHA-1), ``stored_bytes`` (payload size) and, if ``with_payloads``
    is set, ``payload``. Archives are streamed, so they can be any size. A corrupt archive fails the job.
    """
    schema = (
        _HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _HEADER_SCHEMA
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for record_no, record in enumerate(_read_archive_records(archive)):
                if row := _record_to_row(record):
                    rows.append(row | {"archive": archive, "record_no": record_no})
                    n_bytes += _HEADER_BYTES + len(record.block)
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _list_archives(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each header from ``read_archives`` to its ``original``, the first response with the same payload.

    Responses are ordered by ``page_id`` (nulls last), then capture date, then position in the archives, so exactly
    one response in each set of duplicates is its own original. A revisit with no matching response has a null
    original. Originals are selected with partial aggregation, and the join is salted for skewed digests.
    """
    headers = materialise(records.select(*_HEADER_SCHEMA.names))
    sort_keys = [
        col("page_id").isNull().alias("lacks_id"),
        "page_id",
        "captured_at",
        "archive",
        "record_no",
    ]
    original = (
        F.min(struct(*sort_keys, "record_id", "url", "stored_bytes"))
        .dropFields("lacks_id")
        .alias("original")
    )
    originals = (
        headers.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(original)
    )
    return salted_join(
        headers, originals, ["payload_digest"], ["archive", "record_no"], "left"
    )


def _as_revisit(response: Record, original: dict) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Truncated": "length",
    }
    return Record(response.fields, response.parts()[0]).with_fields(fields)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Copy a folder of archives, replacing duplicate responses with revisit records that refer to the original.

    Payloads smaller than ``min_bytes`` are always kept. Each file gets a new ``warcinfo`` record, and each record's
    length and block digest are recomputed. Record IDs are preserved so that references stay valid, and other
    record types pass through. Returns a manifest in the same format as ``write_archives``.
    """
    archives, target, now = (
        _list_archives(spark, source),
        _prepare_output_folder(spark, target),
        _format_timestamp(),
    )
    duplicates = resolve_revisits(read_archives(spark, source)).where(
        (col("record_type") == "response")
        & (col("stored_bytes") >= min_bytes)
        & expr("archive <> original.archive OR record_no <> original.record_no")
    )
    change = struct(
        "record_no",
        "payload_digest",
        "original.record_id",
        "original.url",
        "original.captured_at",
    )
    changes = duplicates.groupBy("archive").agg(collect_list(change).alias("changes"))

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for plan in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            originals = {entry["record_no"]: entry for entry in plan["changes"] or []}
            records = (
                (
                    _as_revisit(record, originals[record_no])
                    if record_no in originals
                    else record
                )
                for record_no, record in enumerate(
                    _read_archive_records(plan["archive"])
                )
            )
            name = posixpath.basename(plan["archive"])
            name = name if name.endswith(".gz") else f"{name}.warc.gz"
            yield _write_archive(target, name, records, now, float("inf"))

    rewrite_plans = archives.join(changes, "archive", "left").repartition(
        max(len(archives.inputFiles()), 1)
    )
    return materialise(
        rewrite_plans.mapInArrow(rewrite_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
