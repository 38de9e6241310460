"""Test the download jobs against a per-file reference implementation, including quarantines and reruns."""

from collections import defaultdict
from dataclasses import asdict

import pytest
from barograph.plans import downloads, revisions
from barograph.sources import csv_files, payloads
from barograph.sources.downloads import decode_downloads, build_source_tables
from barograph.sources.landing import read_downloads
from barograph.storage.table import StoredTable
from barograph.streaming.downloads import LandedFileIngest, stream_landed_file_ingest
from tests import awkward, by_hand
from tests.by_hand import day, first_day, number
from tests.support import assert_same_rows, collect_rows

CUBE_DATASETS = ("cpi", "labour", "gdp")


def read_stored_table(spark, base_dir, name, schema):
    return StoredTable(spark, f"{base_dir}/{name}", schema).read()


def test_resolves_envelopes_at_any_depth(spark, data_dir):
    files = by_hand.downloads(data_dir)
    latest_by_url = {file.source_url: file for file in files}
    expected = [
        (file.file_id, *by_hand.resolve_download(file, latest_by_url))
        for file in files
        if file.kind == "json"
    ]
    assert_same_rows(downloads.follow_download_envelopes(spark, data_dir), expected)


def test_decoding_reports_all_files_and_quarantines_unreadable_files(
    spark, data_dir, tmp_path
):
    files = [file for file in by_hand.downloads(data_dir) if file.outcome]
    expected = [
        (f.file_id, f.outcome, f.member_name, f.header, f.header and len(f.records))
        for f in files
    ]
    assert_same_rows(downloads.decode_landed_files(spark, data_dir, tmp_path), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/unreadable_files").select(
        "file_id", "reason"
    )
    assert_same_rows(
        quarantine_df,
        [(file.file_id, file.outcome) for file in files if file.outcome != "ok"],
    )


def test_schema_check_resolves_aliases_and_reports_unusable_files(
    spark, data_dir, tmp_path
):
    def build_expected_row(file):
        if not file.resolved:
            return file.file_id, False, None, None, None
        return (
            file.file_id,
            True,
            *file.resolved[:2],
            file.resolved[-1] if file.dataset == "labour" else None,
        )

    files = [file for file in by_hand.downloads(data_dir) if file.header]
    assert_same_rows(
        downloads.landed_schema_check(spark, data_dir, tmp_path),
        map(build_expected_row, files),
    )
    report_df = spark.read.parquet(f"{tmp_path}/unusable_files")
    assert_same_rows(
        report_df.select("file_id", "present_columns"),
        [(f.file_id, f.header) for f in files if not f.resolved],
    )
    assert report_df.where(
        "reason = 'missing_columns' AND size(needed_columns) < 2"
    ).isEmpty()


def test_detects_seasonal_column_by_content(spark, data_dir):
    files = [
        file
        for file in by_hand.downloads(data_dir)
        if file.header and file.dataset == "labour"
    ]
    assert_same_rows(
        downloads.detect_seasonal_column(spark, data_dir),
        [(file.file_id, *file.seasonal) for file in files],
    )


def compute_expected_cube_rows(data_dir):
    return [
        (
            file.file_id,
            record_no,
            file.dataset,
            file.cell(record, "GEO"),
            file.cell(record, "VECTOR"),
        )
        + (first_day(file.cell(record, "REF_DATE")), number(file.cell(record, "VALUE")))
        + tuple(file.cell(record, header) for header in by_hand.COLUMN_HEADERS.values())
        for file, record_no, record in by_hand.read_usable_records(
            data_dir, *CUBE_DATASETS
        )
    ]


def test_cube_files_load_into_one_table(spark, data_dir, tmp_path):
    assert_same_rows(
        downloads.ingest_cube_files(spark, data_dir, tmp_path),
        compute_expected_cube_rows(data_dir),
    )
    rejected = [
        (file.file_id,)
        for file in by_hand.downloads(data_dir)
        if file.dataset in CUBE_DATASETS and not file.resolved
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine", "file_id bigint"), rejected
    )


def test_rerun_ingests_only_new_files(spark, awkward_dir, tmp_path):
    subset_dir = awkward.write_tables(
        tmp_path / "half", {"landed_files": awkward.tables()["landed_files"][::2]}
    )
    for input_dir in (subset_dir, awkward_dir, awkward_dir):
        assert_same_rows(
            downloads.ingest_cube_files(spark, input_dir, tmp_path / "out"),
            compute_expected_cube_rows(input_dir),
        )
    quarantine_df = read_stored_table(
        spark, tmp_path / "out", "quarantine", "file_id bigint"
    )
    assert quarantine_df.count() == quarantine_df.distinct().count()


def test_sdmx_files_load_with_normalized_column_names(spark, data_dir):
    def build_expected_row(file, record_no, record):
        period, value = (file.cell(record, name) for name in file.resolved)
        codes = (file.cell(record, code.upper()) for code in awkward.SDMX_CODES)
        geo = file.cell(record, "REF_AREA", file.geo)
        trimmed_period = period and period.strip(" \t\r\n")
        return (
            file.file_id,
            record_no,
            geo,
            *codes,
            trimmed_period,
            first_day(period),
            number(value),
        )

    expected = [
        build_expected_row(*entry)
        for entry in by_hand.read_usable_records(data_dir, "confidence")
    ]
    assert_same_rows(downloads.ingest_sdmx_files(spark, data_dir), expected)


def test_positional_feeds_ignore_headers(spark, data_dir):
    records = by_hand.read_usable_records(data_dir, "volatility")
    expected = [
        (file.file_id, record_no, file.geo, day(record[0]), number(record[1]))
        for file, record_no, record in records
    ]
    assert_same_rows(downloads.ingest_positional_feeds(spark, data_dir), expected)


def test_sectioned_feeds_are_unpivoted_to_long_format(spark, data_dir, tmp_path):
    quotes, undated, rejected = [], [], []
    for file in (
        file
        for file in by_hand.downloads(data_dir)
        if file.dataset in ("policy", "yields")
    ):
        if "date" not in (file.header or ()):
            rejected.append((file.file_id, file.header))
            continue
        for record_no, record in enumerate(file.records, start=1):
            quote_date = day(file.cell(record, "date"))
            if not quote_date:
                undated.append((file.file_id, record_no))
            elif quote_date.year >= 1990:
                values = {
                    name: number(record[file.header.index(name)])
                    for name in file.header
                    if name != "date"
                }
                quotes += [
                    (file.file_id, record_no, name, file.geo, quote_date, value)
                    for name, value in values.items()
                ]
    assert_same_rows(
        downloads.ingest_sectioned_feeds(spark, data_dir, tmp_path), quotes
    )
    assert_same_rows(
        read_stored_table(
            spark, tmp_path, "undated_records", "file_id bigint, record_no bigint"
        ),
        undated,
    )
    assert_same_rows(
        read_stored_table(
            spark,
            tmp_path,
            "quarantine",
            "file_id bigint, present_columns array<string>",
        ),
        rejected,
    )


def compute_expected_snapshot(file):
    values_by_key = defaultdict(list)
    for record in file.records:
        vector = file.cell(record, "VECTOR")
        month = first_day(file.cell(record, "REF_DATE"))
        if (
            vector
            and month
            and (value := number(file.cell(record, "VALUE"))) is not None
        ):
            values_by_key[vector, month].append(value)
    return {key: max(values) for key, values in values_by_key.items()}


def test_merging_refetched_cubes_logs_changes_and_keeps_latest_snapshot(
    spark, data_dir, tmp_path
):
    expected_log, latest_snapshots = [], {}
    for file in (
        file
        for file in by_hand.downloads(data_dir)
        if file.resolved and file.dataset in CUBE_DATASETS
    ):
        previous_id, old = latest_snapshots.get((file.geo, file.dataset), (None, {}))
        new = compute_expected_snapshot(file)
        is_unchanged = [old[key] == new[key] for key in old.keys() & new]
        counts = (
            len(new) - len(is_unchanged),
            is_unchanged.count(False),
            len(old) - len(is_unchanged),
            is_unchanged.count(True),
        )
        expected_log.append(
            (file.file_id, file.geo, file.dataset, previous_id, *counts)
        )
        latest_snapshots[file.geo, file.dataset] = file.file_id, new
    assert_same_rows(revisions.merge_refetched_cubes(spark, data_dir), expected_log)

    files = [asdict(file) for file in by_hand.downloads(data_dir)]
    for batch_no, batch in enumerate([files[1::2], files[::2], files[:60]]):
        batch_dir = awkward.write_tables(
            tmp_path / f"part{batch_no}", {"landed_files": batch}
        )
        incremental_df = revisions.merge_refetched_cubes(
            spark, batch_dir, tmp_path / "out"
        )
    assert_same_rows(incremental_df, expected_log)
    snapshots_df = read_stored_table(
        spark,
        tmp_path / "out",
        "snapshots",
        "geo string, dataset string, vector string, date date, value double",
    )
    assert_same_rows(
        snapshots_df,
        [
            (*cube, *key, value)
            for cube, (_, new) in latest_snapshots.items()
            for key, value in new.items()
        ],
    )


def test_stream_ingests_each_usable_file_once(spark, data_dir, tmp_path):
    groups = defaultdict(list)
    for file in by_hand.downloads(data_dir):
        groups[file.geo, file.dataset].append(file)

    def summarize_files(files):
        usable = [(file.file_id, len(file.records)) for file in files if file.resolved]
        return (
            len(files),
            len(usable),
            sum(n_records for _, n_records in usable),
            *(usable[-1] if usable else (None, None)),
        )

    assert_same_rows(
        stream_landed_file_ingest(spark, data_dir, tmp_path),
        [(*key, *summarize_files(files)) for key, files in groups.items()],
    )
    job = LandedFileIngest(spark, tmp_path)
    records = by_hand.read_usable_records(
        data_dir, *by_hand.REQUIRED_HEADERS, "volatility"
    )
    assert_same_rows(
        job.records.read().drop("cells"),
        [(file.file_id, record_no) for file, record_no, _ in records],
    )
    assert job.quarantine.read().count() == sum(
        not file.resolved for file in by_hand.downloads(data_dir)
    )


def build_source_row(file, record):
    period, value = (
        record
        if file.dataset == "volatility"
        else (file.cell(record, name) for name in file.resolved[:2])
    )
    defaults = {
        "age_group": "15 years",
        "estimates": awkward.HEADLINE_GDP_DIMENSIONS["estimates"],
    }
    return {
        **dict.fromkeys(["geo", "ref_area"], file.geo),
        **dict.fromkeys(["ref_date", "time_period", "obs_date"], period),
        **dict.fromkeys(["obs_value", "static_atable_v39079", "yld_10y", "vix"], value),
        **{
            name: file.cell(record, header, defaults.get(name))
            for name, header in by_hand.COLUMN_HEADERS.items()
        },
        **{
            name: file.cell(record, name.upper(), code)
            for name, code in awkward.SDMX_CODES.items()
        },
        "yld_2y": file.cell(record, "BD.CDN.2YR.DQ.YLD"),
        "obs_status": file.cell(record, file.seasonal[0] or "none"),
    }


def drop(target_dir, files):
    for name, content in files.items():
        (target_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (target_dir / name).write_bytes(content)
    return target_dir


def test_ingests_from_landing_directory_instead_of_table(spark, tmp_path):
    files = {
        "geo=North%2FSouth/dataset=volatility/id-7.zip": awkward.build_archive(
            {"t.csv": b"d,v\n2020-01-02,11\n"}
        ),
        "geo=007/dataset=volatility/latest": b"d,v\n2020-01-03,12\n",
        "geo=007/dataset=volatility/wide.csv": b"d,v,w\n2020-01-03,12,13\n",
        "geo=007/dataset=policy/other.csv": b"d,v\n2020-01-03,14\n",
    }
    loaded_df = downloads.ingest_positional_feeds(
        spark, drop(tmp_path / "landing", files), tmp_path / "out"
    )
    assert_same_rows(
        loaded_df.selectExpr("file_id = 7", "geo", "vix"),
        [(True, "North/South", 11.0), (False, "007", 12.0)],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path / "out", "quarantine", "reason string"),
        [("wrong_width",)],
    )


def test_overwritten_file_is_ingested_when_content_changes(spark, tmp_path):
    for close in (b"11", b"12", b"12"):
        landing_dir = drop(
            tmp_path / "landing",
            {"geo=A/dataset=volatility/latest.csv": b"d,v\n2020-01-02," + close},
        )
        loaded_df = downloads.ingest_positional_feeds(
            spark, landing_dir, tmp_path / "out"
        )
    assert_same_rows(loaded_df.select("vix"), [(11.0,), (12.0,)])


def test_colliding_ids_and_empty_files_are_quarantined(spark, tmp_path):
    body = b"d,v\n2020-01-02,11\n"
    names = ["A/id-1.csv", "B/id-1.csv", "A/id-2.csv", "A/id-2.copy"]
    for files in (
        dict.fromkeys(names, body) | {"C%2FD +é/none yet": b""},
        {"B/id-2.csv": body},
    ):
        partitioned_files = {
            f"geo={name.replace('/', '/dataset=volatility/')}": content
            for name, content in files.items()
        }
        loaded_df = downloads.ingest_positional_feeds(
            spark, drop(tmp_path / "landing 1", partitioned_files), tmp_path / "out"
        )
    assert_same_rows(loaded_df.select("file_id", "geo"), [(2, "A")])
    assert_same_rows(
        read_stored_table(
            spark, tmp_path / "out", "quarantine", "geo string, reason string"
        ),
        [*((geo, "colliding_id") for geo in "ABB"), ("C/D +é", "bad_text")],
    )


@pytest.mark.parametrize(
    ("body", "records"),
    [
        (b"a,b\r1,x\ry", [["1", "x"], ["y"]]),
        (b'a,b\n"x"y,2"\n', [["xy", '2"']]),
        (b'a,b\n \t\n" "\n"x\n \n",\n', [[" "], ["x\n \n", ""]]),
    ],
)
def test_csv_payload_handles_bare_cr_text_after_quotes_and_blank_lines(body, records):
    assert list(payloads.CsvPayload(body, "csv", is_sectioned=False).chunks()) == [
        records
    ]


def test_sdmx_area_codes_are_mapped_to_geos(spark, table, tmp_path):
    drop(
        tmp_path,
        {
            "geo=Northland/dataset=confidence/a.csv": b"REF_AREA,TIME,Value\nNRD,2020-01,1\nSUD,2020-01,2\n"
        },
    )
    area_codes_df = table(
        "geo string, area_code string", [("Northland", "NRD"), ("Southland", "SUD")]
    )
    tables = build_source_tables(
        decode_downloads(read_downloads(spark, tmp_path)), area_codes_df
    )
    assert collect_rows(tables["sdmx_obs"].select("geo", "freq", "obs_value")) == [
        ("Northland", "M", "1")
    ]


def test_directory_without_downloads_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="holds neither"):
        downloads.route_landed_payloads(spark, tmp_path)


def test_streams_files_from_landing_directory(spark, tmp_path):
    for name, body in [
        ("id-1", b"d,v\n2020-01-02,11\n"),
        ("id-3", b""),
        ("id-2", b"d,v\n2020-01-02,11\n"),
    ]:
        landing_dir = drop(
            tmp_path / "landing", {f"geo=A/dataset=volatility/{name}": body}
        )
        job = LandedFileIngest(spark, tmp_path / "out")
        job.watch(landing_dir).awaitTermination()
    assert_same_rows(job.result(), [("A", "volatility", 3, 2, 2, 2, 1)])
    assert_same_rows(
        job.quarantine.read().select("file_id", "reason"), [(3, "bad_text")]
    )


def test_csv_reader_preserves_text_and_reads_na_markers_as_null(spark, tmp_path):
    drop(tmp_path, {"a.csv": b'month,a.b\n2020-01,NA\n"x,\n""y""", NA\n'})
    assert_same_rows(
        csv_files.scan_csv(spark, tmp_path, multi_line=True),
        [("2020-01", None), ('x,\n"y"', " NA")],
    )
    assert csv_files.scan_positional_csv(spark, tmp_path, ["date", "vix"]).columns == [
        "date",
        "vix",
    ]
    with pytest.raises(ValueError, match=r"present are \['month', 'a.b'\]"):
        csv_files.scan_positional_csv(spark, tmp_path, ["date"])
    with pytest.raises(Exception, match="a.csv"):
        csv_files.scan_csv(spark, tmp_path).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_header_or_column_count_mismatch_in_any_file_raises(
    spark, tmp_path, multi_line
):
    drop(tmp_path, {"usual.csv": b"a,b\n" + b"1,2\n" * 9, "swapped.csv": b"b,a\n3,4\n"})
    assert (
        csv_files.scan_positional_csv(spark, tmp_path, ["x", "y"], multi_line).count()
        == 10
    )
    with pytest.raises(Exception, match="swapped.csv"):
        csv_files.scan_csv(spark, tmp_path, multi_line=multi_line).collect()
    drop(tmp_path, {"wide.csv": b"a,b,c\n5,6,7\n"})
    with pytest.raises(Exception, match="wide.csv"):
        csv_files.scan_positional_csv(spark, tmp_path, ["x", "y"], multi_line).select(
            "y"
        ).collect()


def test_large_csv_file_is_split_across_partitions(spark, tmp_path, settings):
    with settings({"spark.sql.files.maxPartitionBytes": "10k"}):
        df = csv_files.scan_csv(
            spark, drop(tmp_path, {"a.csv": b"a,b\n" + b"1,2\n" * 10_000})
        )
        assert collect_rows(
            df.selectExpr("spark_partition_id() AS n").selectExpr("count(*)", "max(n)")
        ) == [(10_000, 3)]


def test_file_readers_resolve_headers_per_file(spark, tmp_path):
    drop(
        tmp_path / "zips",
        {
            "one": awkward.build_archive(
                {"a.txt": b"", "t.CSV": b"b,a\n1,2\n", "u.csv": b"a\n9\n"}
            )
        },
    )
    drop(tmp_path, {"plain": b"a\n3\n", "envelope": b' {"status": "SUCCESS"}'})
    assert_same_rows(
        csv_files.scan_zip_csv(spark, tmp_path / "zips", ["a", "b"]).drop("path"),
        [(1, "2", "1")],
    )
    mixed_df = csv_files.scan_mixed_payloads(spark, tmp_path, ["a", "b"]).drop("path")
    assert_same_rows(
        mixed_df,
        [("zip", 1, "2", "1"), ("csv", 1, "3", None), ("json", None, None, None)],
    )


@pytest.mark.parametrize("bytes_held", [1 << 27, 1])
def test_sectioned_reader_skips_preamble_and_numbers_records_in_large_files(
    spark, tmp_path, monkeypatch, bytes_held
):
    monkeypatch.setattr(payloads, "_BYTES_HELD", bytes_held)
    drop(
        tmp_path,
        {
            "a": b'\xef\xbb\xbfabout\r\n"observations"\r\nx.y\r\n'
            + b"".join(b"%d\r\n" % n for n in range(1, 45_001))
        },
    )
    records_df = csv_files.scan_sectioned_csv(spark, tmp_path, ["x.y"])
    assert records_df.where("record_no = `x.y`").count() == records_df.count() == 45_000


def test_archive_reader_raises_without_csv_member(spark, tmp_path):
    with pytest.raises(Exception, match="no_csv_member"):
        csv_files.scan_zip_csv(
            spark,
            drop(tmp_path, {"a.zip": awkward.build_archive({"a.txt": b""})}),
            ["a"],
        ).collect()
