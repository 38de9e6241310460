"""Naive, file-by-file reference implementation of the download jobs. Shares no code with the library."""

import io
import json
import math
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null None NaN nan -NaN -nan <NA> #NA #N/A 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
}
NAICS = "North American Industry Classification System (NAICS)"
COLUMN_HEADERS = {
    "product": "Products and product groups",
    "uom": "UOM",
    "terminated_flag": "TERMINATED",
    "characteristic": "Labour force characteristics",
    "sex": "Sex/Gender",
    "age_group": "Age group",
    "statistic": "Statistics",
    "data_type": "Data type",
    "seasonal_adjustment": "Seasonal adjustment",
    "naics": NAICS,
    "prices": "Prices",
    "estimates": "Estimates",
}
REQUIRED_HEADERS = {
    "cpi": [
        "REF_DATE",
        "VALUE",
        "GEO",
        "Products and product groups",
        "UOM",
        "TERMINATED",
    ],
    "labour": [
        "REF_DATE",
        "VALUE",
        "GEO",
        "Labour force characteristics",
        "Sex/Gender",
    ],
    "gdp": ["REF_DATE", "VALUE", "GEO", NAICS, "Seasonal adjustment", "Prices"],
    "confidence": ["TIME_PERIOD/TIME/Time period", "OBS_VALUE/Value/Observation value"],
    "policy": ["date", "STATIC_ATABLE_V39079/V39079"],
    "yields": ["date", "BD.CDN.10YR.DQ.YLD", "BD.CDN.2YR.DQ.YLD"],
}
CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)")?(?!")([^,\r\n]*)(,|\r\n?|\n|\Z)')


def number(text):
    text = (text or "").strip(" \t\r\n")
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def day(text, suffix=""):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)", (text or "").strip(" \t\r\n") + suffix, re.ASCII
    )
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def first_day(text):
    return day(text, "-01")


def split_csv(text):
    records, record, pos = [], [], 0
    while pos < len(text) or record:
        match = CSV_FIELD_PATTERN.match(text, pos)
        if not match:
            raise ValueError("unclosed quote")
        record.append((match[1] or "").replace('""', '"') + match[2])
        pos = match.end()
        if match[3] != ",":
            records += (
                []
                if len(record) == 1 and match[1] is None and not match[2].strip(" \t")
                else [record]
            )
            record = []
    return records


@dataclass
class Download:
    file_id: int
    geo: str
    dataset: str
    source_url: str
    fetched_at: datetime
    http_status: int | None
    content_type: str | None
    payload: bytes | None
    outcome = member_name = header = records = None

    def __post_init__(self):
        self.age = (self.fetched_at, self.file_id)
        content_type = (self.content_type or "").lower()
        if self.http_status is None or self.http_status >= 400 or self.payload is None:
            self.kind = "failed"
        elif "application/json" in content_type or self.payload.lstrip()[:1] == b"{":
            self.kind = "json"
        else:
            self.kind = (
                "zip"
                if "application/zip" in content_type or self.payload[:2] == b"PK"
                else "csv"
            )
            self.outcome = self._decode()

    def _decode(self):
        body = self.payload
        if self.kind == "zip":
            try:
                archive = zipfile.ZipFile(io.BytesIO(body))
                name = next(
                    filter(re.compile(r"(?i)\.csv\Z").search, archive.namelist())
                )
                body, self.member_name = archive.read(name), name
            except StopIteration:
                return "no_csv_member"
            except zipfile.BadZipFile:
                return "bad_archive"
        try:
            text = body.decode().removeprefix("\ufeff")
            marker = re.search(
                r'(?i)(?<![^\r\n])[ \t]*"*OBSERVATIONS"*[ \t]*(\r\n?|\n|\Z)', text
            )
            if (
                self.dataset in ("policy", "yields")
                and marker
                and marker.end() < len(text)
            ):
                text = text[marker.end() :]
            header, *records = split_csv(text)
        except ValueError:
            return "bad_text"
        if any(len(record) > len(header) for record in records):
            return "bad_text"
        padded_records = (
            record + [""] * (len(header) - len(record)) for record in records
        )
        self.header = header
        self.records = [
            [None if value in NULL_TOKENS else value for value in record]
            for record in padded_records
        ]
        return "ok"

    def column(self, aliases):
        return next((name for name in aliases.split("/") if name in self.header), None)

    def cell(self, record, aliases, default=None):
        name = self.column(aliases)
        return record[self.header.index(name)] if name else default

    @cached_property
    def seasonal(self):
        for name in ("Seasonal adjustment", "Statistics", "Data type"):
            if n_adjusted := sum(
                "Seasonally adjusted" in (self.cell(record, name) or "")
                for record in self.records
            ):
                return name, n_adjusted
        return None, 0

    @cached_property
    def resolved(self):
        """The headers matching the dataset's required columns, or None if the file is not usable."""
        if self.outcome != "ok" or (self.dataset == "labour" and not self.seasonal[0]):
            return None
        if self.dataset == "volatility":
            return self.header if len(self.header) == 2 else None
        matched_headers = [
            self.column(aliases) for aliases in REQUIRED_HEADERS.get(self.dataset, [])
        ]
        return matched_headers if matched_headers and all(matched_headers) else None


@cache
def downloads(data_dir):
    rows = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    return sorted((Download(**row) for row in rows), key=lambda file: file.age)


def read_usable_records(data_dir, *datasets):
    files = (
        file
        for file in downloads(data_dir)
        if file.resolved and file.dataset in datasets
    )
    return [
        (file, record_no, record)
        for file in files
        for record_no, record in enumerate(file.records, start=1)
    ]


def resolve_download(file, latest_by_url):
    visited_ids = set()
    while file.kind == "json":
        if file.file_id in visited_ids:
            return "loop", None
        visited_ids.add(file.file_id)
        try:
            envelope = {**json.loads(file.payload.decode())}
        except (ValueError, TypeError):
            return "bad_json", None
        links = [
            envelope[key]
            for key in ("object", "file")
            if isinstance(envelope.get(key), str) and envelope[key]
        ]
        if envelope.get("status") != "SUCCESS" or not links:
            return "no_link" if envelope.get("status") == "SUCCESS" else "refused", None
        if links[0] not in latest_by_url:
            return "not_landed", None
        file = latest_by_url[links[0]]
    return ("failed", None) if file.kind == "failed" else ("resolved", file.file_id)
