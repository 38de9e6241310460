"""Test WARC archives with round trips and raw byte checks. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from barograph.llm import jobs, warc
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_raw_records(archive_dir):
    """Yield the headers and content block of each record, asserting one record per gzip member."""
    for path in archive_dir.iterdir():
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            raw_headers, _, body = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
            remaining = decompressor.unused_data
            assert (
                raw_headers.startswith(b"WARC/1.1\r\n")
                and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert headers["WARC-Block-Digest"] == f"sha1:{digest(body[:-4])}"
            yield headers, body[:-4]


@pytest.fixture
def pages():
    warc_like_body = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    bodies = [
        None,
        "",
        warc_like_body,
        warc_like_body,
        generate_text("long", 300_000),
        *(generate_text(n % 3, 20) for n in range(30)),
    ]
    return [(20 - n, f"http://example.org/{n}", html) for n, html in enumerate(bodies)]


def compute_expected_report(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if min_id_by_payload[payload] == page_id
            else ("revisit", min_id_by_payload[payload])
        )
        yield page_id, len(payload), digest(payload), *type_and_reference


def test_job_matches_expected_report_on_sample_data(spark, sample_dir, sample_rows):
    rows = sample_rows("pages", "page_id", "url", "html")
    assert_same_rows(
        jobs.archived_pages(spark, sample_dir), compute_expected_report(rows)
    )


def test_duplicates_become_revisits_referencing_original_response(
    spark, documents, pages, tmp_path, settings
):
    documents(pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    with settings({"spark.barograph.rowsPerSalt": "3"}):
        assert_same_rows(
            jobs.archived_pages(spark, tmp_path, tmp_path / "out put"),
            compute_expected_report(pages),
        )

    records = list(read_raw_records(tmp_path / "out put"))
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    revisits = [
        (headers, block)
        for headers, block in records
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(headers_by_id) == len(records) and len(revisits) == 29
    for headers, block in revisits:
        original = headers_by_id[headers["WARC-Refers-To"]]
        assert (
            original["WARC-Type"] == "response"
            and block.index(b"\r\n\r\n") == len(block) - 4
        )
        assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_payloads_round_trip_across_multiple_files(spark, table, pages, tmp_path):
    manifest_df = warc.write_archives(
        table(PAGES_SCHEMA, pages).coalesce(1), tmp_path, archive_bytes=2000
    )
    assert_same_rows(
        manifest_df.select("n_bytes"),
        [(path.stat().st_size,) for path in tmp_path.iterdir()],
    )
    records_df = warc.read_archives(spark, tmp_path, with_payloads=True).select(
        "page_id", "url", "payload"
    )
    assert manifest_df.count() > 5
    assert_same_rows(
        records_df,
        [(page_id, url, (html or "").encode()) for page_id, url, html in pages],
    )


def test_repeated_deduplication_handles_edge_case_rows_and_small_payloads(
    spark, table, tmp_path
):
    rows = [
        (None, None, "same"),
        (4, "http://a/\r\nWARC-Type: x", "same"),
        (4, "", "same"),
        *[(5, "u", "x")] * 2,
    ]
    warc.write_archives(table(PAGES_SCHEMA, rows).coalesce(1), tmp_path / "0")
    for step in (0, 1):
        warc.deduplicate_archives(
            spark, tmp_path / f"{step}", tmp_path / f"{step + 1}", min_bytes=2
        )
    assert collect_rows(
        warc.read_archives(spark, tmp_path / "2").select(
            "page_id", "url", "record_type"
        )
    ) == [
        (None, "about:blank", "revisit"),
        (4, "http://a/%0D%0AWARC-Type:%20x", "response"),
        (4, "about:blank", "revisit"),
        *[(5, "u", "response")] * 2,
    ]


def test_external_archives_with_orphan_revisit_and_truncated_record(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: request\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type:\r\n revisit\r\nWARC-Payload-Digest: sha1:abc\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, tmp_path))
    assert collect_rows(
        resolved_df.select("record_no", "payload_digest", "original")
    ) == [(1, "ABC", None)]

    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\ncut")
    )
    with pytest.raises(Exception, match="b.warc.gz has a record that is cut short"):
        warc.read_archives(spark, tmp_path).collect()


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, table, tmp_path):
    table(PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(table(PAGES_SCHEMA, []), tmp_path)
